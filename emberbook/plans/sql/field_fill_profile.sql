WITH counts AS (
  SELECT f.field_id, f.type_code,
         count(DISTINCT a.asset_id) FILTER (value_text <> '') AS filled_assets,
         count(value_id) AS value_count,
         count(value_id) FILTER (coalesce(value_text, '') = '') AS blank_count,
         count(*) FILTER (regexp_full_match(value_text, '[+-]?[0-9]+')) AS integer_count,
         count(try_cast(value_text AS DATE))
           FILTER (regexp_full_match(value_text, '\d{4}-\d\d-\d\d')) AS date_count,
         count(*) FILTER (length(value_text) > 500) AS long_count,
         max(length(value_text))::INT AS max_length
  FROM clean_fields f
  LEFT JOIN stripped_values v ON v.field_id = f.field_id
  LEFT JOIN asset a ON a.asset_id = v.asset_id AND rtrim(a.type_code, ' ') = f.type_code
  GROUP BY 1, 2)
SELECT field_id, coalesce(assets, 0) AS type_assets, filled_assets,
       filled_assets / assets AS fill_rate,
       value_count, blank_count, integer_count, date_count, long_count, max_length
FROM counts
LEFT JOIN (SELECT rtrim(type_code, ' ') AS type_code, count(*) AS assets FROM asset GROUP BY 1)
  USING (type_code)
