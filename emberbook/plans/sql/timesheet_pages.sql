-- The distinct pages; items is null unless the page is readable.
SELECT page_id, strftime(date_from, '%Y-%m') AS work_month, fetched_at,
       CASE WHEN json_type(content -> 'values') = 'ARRAY' THEN content -> 'values' END AS items
FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS content FROM timesheet_page)
