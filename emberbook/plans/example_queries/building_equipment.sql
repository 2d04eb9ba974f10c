-- How many assets of each type the tenant has in each building.
SELECT b.building_id, rtrim(b.building_name) AS building_name, a.type_code, a.asset_count
FROM (
  SELECT building_id, rtrim(type_code) AS type_code, count(*) AS asset_count
  FROM asset
  WHERE tenant_id = :tenant_id
  GROUP BY ALL
) a
JOIN building b USING (building_id)
