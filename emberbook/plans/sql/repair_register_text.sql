WITH cells(table_name, column_name, row_id, cell) AS (
  SELECT 'site', 'site_name', site_id, site_name FROM site
  UNION ALL SELECT 'building', 'building_name', building_id, building_name FROM building
  UNION ALL SELECT 'building', 'street', building_id, street FROM building
  UNION ALL SELECT 'person', 'first_name', person_id, first_name FROM person
  UNION ALL SELECT 'person', 'last_name', person_id, last_name FROM person
  UNION ALL SELECT 'field_value', 'value_text', value_id, value_text FROM field_value)
SELECT table_name, column_name, row_id,
       trim(cell.replace('Ã¦', 'æ').replace('Ã¸', 'ø').replace('Ã¥', 'å')
                .replace('Ã&#134;', 'Æ').replace('Ã&#152;', 'Ø').replace('Ã&#133;', 'Å'),
            (FROM blanks)) AS repaired_text,
       len(regexp_extract_all(cell, 'Ã(?:¦|¸|¥|&#134;|&#152;|&#133;)'))::INT AS repair_count
FROM cells
WHERE repair_count > 0
