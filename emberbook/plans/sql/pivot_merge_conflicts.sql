SELECT building_name, building_ref, site_name, site_ref, type_code, type_text, tag,
       count(*) AS value_count, count(DISTINCT asset_id) AS asset_count,
       count(DISTINCT value_text) AS distinct_count, max(value_text) AS kept_value,
       arg_max(value_text, value_id) AS newest_value, kept_value <> newest_value AS newest_lost
FROM linked_values
WHERE tag IS NOT NULL AND trim(value_text, (FROM blanks)) <> ''
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING distinct_count > 1
