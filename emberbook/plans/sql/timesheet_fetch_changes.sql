WITH contents AS (
  SELECT *, (work_date, project_id, employee_id, activity_id, hours) AS content FROM fetch_rows)
SELECT work_month, fetched_at, entry_id,
       CASE WHEN earlier.hours IS NULL THEN 'added'
            WHEN later.hours IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       earlier.hours AS old_hours, later.hours AS new_hours
FROM (SELECT * REPLACE (next_at AS fetched_at) FROM contents WHERE next_at IS NOT NULL) earlier
FULL JOIN (FROM contents WHERE previous_at IS NOT NULL) later
  USING (work_month, fetched_at, entry_id)
WHERE earlier.content IS DISTINCT FROM later.content
