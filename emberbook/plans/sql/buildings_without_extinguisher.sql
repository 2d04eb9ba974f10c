SELECT b.building_id, rtrim(building_name, ' ') AS building_name, rtrim(site_name, ' ') AS site_name,
       count(asset_id) AS other_assets,
       list_sort(list_distinct(list(rtrim(type_code, ' ')))) AS other_types
FROM building b
LEFT JOIN site s ON s.site_id = b.site_id
LEFT JOIN asset a ON a.building_id = b.building_id
WHERE trim(special_fire_risk, ' ') = '1'
GROUP BY 1, 2, 3
HAVING count(*) FILTER (rtrim(type_code, ' ') = 'EXT') = 0
