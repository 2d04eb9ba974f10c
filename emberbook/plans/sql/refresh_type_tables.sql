SELECT * EXCLUDE (row_id) FROM type_table_cells
