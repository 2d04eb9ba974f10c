-- The rows of the type tables, with their keys as stored.
SELECT DISTINCT row_id, type_code AS of_type, 'INST_' || type_code AS table_name,
       coalesce(trim(building_name, (FROM blanks)), '') AS building_name,
       coalesce(trim(building_ref, (FROM blanks)), '') AS building_ref,
       coalesce(trim(site_name, (FROM blanks)), '') AS site_name,
       coalesce(trim(site_ref, (FROM blanks)), '') AS site_ref,
       coalesce(trim(type_code, (FROM blanks)), '') AS type_code,
       coalesce(trim(type_text, (FROM blanks)), '') AS type_text
FROM grouped_values
