SELECT (3 - bit_count(grouping(tenant_id, municipality, type_code)))::INT AS detail_level,
       tenant_id, municipality, type_code,
       count(*) AS asset_count, count(DISTINCT building_id) AS building_count
FROM (SELECT tenant_id, lower(rtrim(municipality, ' ')) AS municipality,
             rtrim(type_code, ' ') AS type_code, b.building_id
      FROM asset a LEFT JOIN building b ON b.building_id = a.building_id)
GROUP BY ROLLUP (tenant_id, municipality, type_code)
HAVING count(*) > 0
