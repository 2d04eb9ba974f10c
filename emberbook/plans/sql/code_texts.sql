-- One text per tenant and code.
SELECT tenant_id, rtrim(code_type, ' ') AS code_type, rtrim(code, ' ') AS code,
       rtrim(max(code_text), ' ') AS code_text
FROM code_list
GROUP BY 1, 2, 3
