SELECT * EXCLUDE (row_id, loaded_at)
FROM type_table_cells
WHERE cell <> '' AND row_id IN (
  SELECT row_id FROM type_table_cells
  WHERE tag = 'service_state' AND lower(cell) IN ('b', 'c', 'k'))
