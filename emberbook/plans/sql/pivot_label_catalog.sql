SELECT label, list_sort(list_distinct(list(DISTINCT type_code))) AS type_codes,
       bool_or(is_coded) AS is_coded, count(DISTINCT field_id) AS field_count,
       count(*) FILTER (trim(value_text, (FROM blanks)) <> '') AS value_count
FROM clean_fields LEFT JOIN field_value USING (field_id)
WHERE trim(label, (FROM blanks)) <> ''
GROUP BY label
