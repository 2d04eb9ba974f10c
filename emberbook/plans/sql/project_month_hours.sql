SELECT project_id, work_month, count(*) AS entry_count,
       count(DISTINCT nullif(employee_id, 0)) AS employee_count, sum(hours) AS total_hours,
       sum(whole_hours)::BIGINT AS whole_hours,
       sum(sum(hours)) OVER (PARTITION BY project_id ORDER BY work_month) AS running_hours
FROM fetch_rows
WHERE next_at IS NULL
GROUP BY 1, 2
