SELECT v.value_id, v.asset_id, v.field_id,
       CASE WHEN a.asset_id IS NULL THEN 'no_asset'
            WHEN b.building_id IS NULL THEN 'no_building'
            WHEN NOT coalesce(a.site_id = b.site_id, false) THEN 'site_mismatch'
            WHEN a.site_id NOT IN (SELECT site_id FROM site) THEN 'no_site'
            WHEN NOT EXISTS (FROM asset_type t WHERE t.tenant_id = a.tenant_id
                             AND rtrim(t.type_code, ' ') = rtrim(a.type_code, ' '))
              THEN 'no_asset_type'
            WHEN f.field_id IS NULL THEN 'no_field'
            ELSE 'wrong_type' END AS reason
FROM field_value v
LEFT JOIN asset a ON a.asset_id = v.asset_id
LEFT JOIN building b ON b.building_id = a.building_id
LEFT JOIN field_def f ON f.field_id = v.field_id
WHERE v.value_id NOT IN (SELECT value_id FROM linked_values)
