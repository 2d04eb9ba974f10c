-- The rows of the complete fetches: valid, within the month, and the last of their id.
SELECT *, trunc(hours)::BIGINT AS whole_hours
FROM timesheet_entries
JOIN complete_fetches USING (work_month, fetched_at)
WHERE is_valid AND in_month
QUALIFY row_number() OVER (
  PARTITION BY work_month, fetched_at, entry_id ORDER BY page_id DESC, entry_no DESC) = 1
