SELECT person_id, rtrim(first_name, ' ') AS first_name, rtrim(last_name, ' ') AS last_name,
       rtrim(title, ' ') AS title, r.code AS role_id, rtrim(r.code_text, ' ') AS role_text,
       rtrim(c.code_text, ' ') AS company_name
FROM person p
LEFT JOIN lookup_texts r ON r.code_type = 'ROLE' AND r.code = p.role_id::VARCHAR
LEFT JOIN lookup_texts c ON c.code_type = 'FIRM' AND c.code = p.company_id::VARCHAR
WHERE tenant_id = 30
