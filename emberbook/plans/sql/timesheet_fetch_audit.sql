SELECT p.work_month, p.fetched_at, (p.work_month || '-01')::DATE AS first_day,
       last_day((p.work_month || '-01')::DATE) AS last_day,
       count(DISTINCT page_id) AS page_count, count(*) FILTER (items IS NULL) AS unreadable_pages,
       unreadable_pages = 0 AS complete, count(entry_no) AS entry_count,
       count(*) FILTER (NOT is_valid) AS invalid_count,
       count(*) FILTER (is_valid AND NOT in_month) AS outside_count,
       count(*) FILTER (is_valid AND in_month)
         - count(DISTINCT entry_id) FILTER (is_valid AND in_month) AS repeat_count,
       count(DISTINCT entry_id) FILTER (is_valid AND in_month) AS row_count
FROM timesheet_pages p
LEFT JOIN timesheet_entries USING (page_id)
GROUP BY 1, 2
