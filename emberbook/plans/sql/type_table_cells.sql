-- Every cell of the type tables, with the id of its row.
WITH tags AS (
  SELECT type_code AS of_type, tag, bool_or(is_coded) AS is_coded
  FROM clean_fields WHERE tag IS NOT NULL GROUP BY ALL),
winners AS (
  SELECT row_id, tag, value_text, code_text FROM grouped_values
  QUALIFY row_number() OVER (
    PARTITION BY row_id, tag ORDER BY value_text DESC NULLS LAST, code_text DESC NULLS LAST) = 1)
SELECT row_id, table_name, TIMESTAMP '2024-04-01 03:00:00' AS loaded_at,
       building_name, building_ref, site_name, site_ref, type_code, type_text, tag,
       coalesce(trim(value_text, (FROM blanks)), '') AS cell,
       CASE WHEN is_coded THEN coalesce(trim(code_text, (FROM blanks)), '') END AS cell_text
FROM type_table_rows
JOIN tags USING (of_type)
LEFT JOIN winners USING (row_id, tag)
