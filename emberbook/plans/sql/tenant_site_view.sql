SELECT site_id, site_name, site_ref, postcode, code_text AS post_town
FROM site
LEFT JOIN lookup_texts ON code_type = 'POST' AND code = rtrim(postcode, ' ')
WHERE tenant_id = 30
