-- One row per entry of a readable page.
WITH typed AS (
  SELECT page_id, work_month, fetched_at, e.key::INT + 1 AS entry_no,
         CASE WHEN json_type(e.value, '$.id') LIKE '%BIGINT'
              THEN try_cast(e.value ->> '$.id' AS BIGINT) END AS entry_id,
         CASE WHEN regexp_full_match(e.value ->> '$.date', '\d{4}-\d\d-\d\d')
              THEN try_cast(e.value ->> '$.date' AS DATE) END AS work_date,
         [coalesce(CASE WHEN json_type(given) LIKE '%BIGINT' THEN try_cast(given AS BIGINT) END, 0)
          FOR given IN json_extract(e.value, ['$.project.id', '$.employee.id', '$.activity.id'])]
           AS ids,
         CASE WHEN json_type(e.value, '$.hours') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN try_cast(e.value ->> '$.hours' AS DOUBLE) END AS hours
  FROM timesheet_pages, json_each(items) e)
SELECT * EXCLUDE (ids), ids[1] AS project_id, ids[2] AS employee_id, ids[3] AS activity_id,
       entry_id IS NOT NULL AND work_date IS NOT NULL AND hours IS NOT NULL AS is_valid,
       strftime(work_date, '%Y-%m') = work_month AS in_month
FROM typed
