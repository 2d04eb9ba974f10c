SELECT building_name, building_ref, site_name, site_ref, type_code, type_text, tag,
       max(value_text) AS cell,
       first(code_text ORDER BY value_text DESC, code_text DESC NULLS LAST) AS code_text,
       count(*) AS value_count
FROM linked_values
WHERE tag IS NOT NULL AND value_text IS NOT NULL
GROUP BY ALL
