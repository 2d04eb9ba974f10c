-- The fetches without an unreadable page, each with its neighbours in the month.
SELECT work_month, fetched_at,
       lag(fetched_at) OVER in_month AS previous_at, lead(fetched_at) OVER in_month AS next_at
FROM timesheet_pages
GROUP BY work_month, fetched_at
HAVING count(items) = count(*)
WINDOW in_month AS (PARTITION BY work_month ORDER BY fetched_at)
