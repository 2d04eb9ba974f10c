SELECT entry_id, work_date, project_id, employee_id, activity_id, whole_hours
FROM fetch_rows
WHERE next_at IS NULL
