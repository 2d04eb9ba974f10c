SELECT entry_id, work_date, project_id, employee_id, activity_id, hours,
       min(fetched_at) OVER (PARTITION BY entry_id) AS first_fetched_at,
       max(fetched_at) OVER (PARTITION BY entry_id) AS last_fetched_at
FROM timesheet_entries
WHERE is_valid
QUALIFY row_number() OVER (
  PARTITION BY entry_id ORDER BY fetched_at DESC, page_id DESC, entry_no DESC) = 1
