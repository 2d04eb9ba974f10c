SELECT DISTINCT trim(t.type_code, ' ') AS type_code, trim(t.type_text, ' ') AS type_text,
       table_name, row_count
FROM asset_type t
JOIN (SELECT table_name, count(*) AS row_count FROM type_table_rows GROUP BY 1)
  ON table_name = 'INST_' || trim(t.type_code, ' ')
