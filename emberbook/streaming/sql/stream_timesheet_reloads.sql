SELECT work_month, entry_id, work_date, project_id, employee_id, activity_id, hours, fetched_at
FROM fetch_rows
WHERE next_at IS NULL
