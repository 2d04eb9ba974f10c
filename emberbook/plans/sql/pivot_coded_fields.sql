WITH cells AS (
  SELECT row_id, tag || if(is_coded, '_extracolumn', '') AS column_name,
         value_text || if(is_coded, '@@@@' || coalesce(code_text, ''), '') AS cell
  FROM grouped_values
  WHERE tag IS NOT NULL AND value_text IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY row_id, column_name ORDER BY value_text DESC, code_text DESC NULLS LAST) = 1)
SELECT * EXCLUDE (row_id)
FROM (SELECT DISTINCT row_id, building_name, building_ref, site_name, site_ref, type_code, type_text
      FROM grouped_values)
LEFT JOIN cells USING (row_id)
