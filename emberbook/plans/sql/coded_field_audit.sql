SELECT f.field_id, v.value_id, f.label, f.type_code, rtrim(v.value_text, ' ') AS stored_code,
       trim(c.code_text, ' ') AS code_text
FROM clean_fields f
LEFT JOIN field_value v ON v.field_id = f.field_id
LEFT JOIN asset a ON a.asset_id = v.asset_id
LEFT JOIN code_texts c
  ON c.tenant_id = a.tenant_id AND c.code_type = f.code_type AND c.code = rtrim(v.value_text, ' ')
WHERE f.is_coded
