-- Each asset's newest linked value per tag, stripped.
SELECT * REPLACE (trim(value_text, (FROM blanks)) AS value_text)
FROM linked_values
QUALIFY row_number() OVER (PARTITION BY asset_id, tag ORDER BY value_id DESC) = 1
