SELECT page_id, entry_no, entry_id, work_date, project_id, employee_id, activity_id, hours, is_valid
FROM timesheet_entries
