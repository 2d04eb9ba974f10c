WITH fields AS (
  SELECT type_code AS of_type, field_id, label, is_coded FROM clean_fields WHERE label IS NOT NULL),
winners AS (
  SELECT row_id, field_id, value_text, code_text FROM grouped_values
  QUALIFY row_number() OVER (PARTITION BY row_id, field_id
                             ORDER BY value_text DESC NULLS LAST, code_text DESC NULLS LAST) = 1)
SELECT table_name, building_name, building_ref, site_name, site_ref, type_code, type_text,
       label || '_' || field_id AS column_name,
       coalesce(trim(value_text, (FROM blanks)), '') AS cell,
       CASE WHEN is_coded THEN coalesce(trim(code_text, (FROM blanks)), '') END AS cell_text
FROM type_table_rows
JOIN fields USING (of_type)
LEFT JOIN winners USING (row_id, field_id)
