WITH tags AS (
  SELECT 'INST_' || type_code AS table_name, tag, bool_or(is_coded) AS is_coded,
         count(DISTINCT f.field_id)::INT AS field_count, count(value_id) AS value_count
  FROM clean_fields f LEFT JOIN field_value v ON v.field_id = f.field_id
  WHERE type_code IS NOT NULL AND tag IS NOT NULL
  GROUP BY 1, 2)
SELECT table_name, tag, if(is_coded, 'code', 'plain') AS column_role, tag AS column_name,
       field_count, value_count
FROM tags
UNION ALL
SELECT table_name, tag, 'text', tag || '_tekst', field_count, value_count FROM tags WHERE is_coded
