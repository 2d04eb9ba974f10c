SELECT value_id, asset_id, building_name, building_ref, site_name, site_ref, type_code, type_text,
       label, coalesce(code_text, value_text) AS shown_value, code, code_text
FROM linked_values
