-- Current values, with the date they spell unless it is the placeholder for unknown.
SELECT *, CASE WHEN regexp_full_match(value_text, '\d{4}-\d\d-\d\d') AND value_text <> '1753-01-01'
               THEN try_cast(value_text AS DATE) END AS value_date
FROM current_values
