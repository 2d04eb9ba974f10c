-- Linked values, numbered by the type-table row that they fall into.
SELECT *, dense_rank() OVER (
         ORDER BY building_name, building_ref, site_name, site_ref, type_code, type_text) AS row_id
FROM linked_values
