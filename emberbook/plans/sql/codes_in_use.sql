SELECT v.value_id, c.tenant_id, c.code_type, c.code, c.code_text, f.field_id,
       rtrim(f.type_code, ' ') AS type_code, trim(f.label, ' ') AS label, trim(f.tag, ' ') AS tag,
       trim(f.field_kind, ' ') AS field_kind, v.asset_id, v.value_text
FROM code_texts c
JOIN field_def f ON f.tenant_id = c.tenant_id AND rtrim(f.code_type, ' ') = c.code_type
JOIN field_value v ON v.field_id = f.field_id AND rtrim(v.value_text, ' ') = c.code
WHERE c.tenant_id = 30
