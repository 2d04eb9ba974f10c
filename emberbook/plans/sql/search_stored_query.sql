SELECT building_id, rtrim(building_name, ' ') AS building_name, rtrim(type_code, ' ') AS type_code,
       count(*) AS asset_count
FROM asset JOIN building USING (building_id)
WHERE tenant_id = 30
GROUP BY 1, 2, 3
HAVING count(*) >= 5
