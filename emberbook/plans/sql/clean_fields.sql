-- The field catalogue without padding; a blank tag is null.
SELECT field_id, rtrim(type_code, ' ') AS type_code, trim(label, ' ') AS label,
       CASE WHEN trim(tag, (FROM blanks)) <> '' THEN trim(tag, ' ') END AS tag,
       coalesce(trim(field_kind, ' ') = 'combobox', false) AS is_coded,
       rtrim(code_type, ' ') AS code_type
FROM field_def
