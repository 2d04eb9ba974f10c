-- The values whose asset, building, site, type and field all exist and agree.
SELECT v.value_id, a.asset_id, a.tenant_id, b.building_id, s.site_id,
       rtrim(b.building_name, ' ') AS building_name, rtrim(b.building_ref, ' ') AS building_ref,
       rtrim(s.site_name, ' ') AS site_name, rtrim(s.site_ref, ' ') AS site_ref,
       t.type_code, t.type_text, f.field_id, f.label, f.tag, f.is_coded,
       rtrim(v.value_text, ' ') AS value_text, c.code, c.code_text
FROM field_value v
JOIN asset a ON a.asset_id = v.asset_id
JOIN building b ON b.building_id = a.building_id AND b.site_id = a.site_id
JOIN site s ON s.site_id = a.site_id
JOIN (SELECT tenant_id, rtrim(type_code, ' ') AS type_code, rtrim(max(type_text), ' ') AS type_text
      FROM asset_type GROUP BY 1, 2) t
  ON t.tenant_id = a.tenant_id AND t.type_code = rtrim(a.type_code, ' ')
JOIN clean_fields f ON f.field_id = v.field_id AND f.type_code = t.type_code
LEFT JOIN code_texts c
  ON c.tenant_id = a.tenant_id AND c.code_type = f.code_type AND c.code = rtrim(v.value_text, ' ')
