WITH attributes AS (
  SELECT asset_id, list(tag ORDER BY tag) AS tags, list(value_text ORDER BY tag) AS vals,
         list(coalesce(code_text, '') ORDER BY tag) AS texts
  FROM current_values WHERE tag IS NOT NULL AND value_text <> '' GROUP BY 1)
SELECT asset_id, tenant_id,
       building_id, coalesce(trim(building_name, (FROM blanks)), '') AS building_name,
       site_id, coalesce(trim(site_name, (FROM blanks)), '') AS site_name,
       trim(type_code, (FROM blanks)) AS type_code,
       coalesce(trim(type_text, (FROM blanks)), '') AS type_text,
       coalesce(tags, []) AS tags, coalesce(vals, []) AS attribute_values,
       coalesce(texts, []) AS attribute_texts
FROM (SELECT DISTINCT ON (asset_id) * FROM linked_values)
LEFT JOIN attributes USING (asset_id)
