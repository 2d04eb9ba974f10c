WITH cells AS (
  SELECT building_name, site_name, type_code, type_text,
         if(trim(label, (FROM blanks)) <> '' AND value_text IS NOT NULL, label, NULL) AS filled,
         value_text
  FROM linked_values)
SELECT building_name, site_name, type_code, type_text, filled AS label,
       max(value_text) FILTER (filled IS NOT NULL) AS cell,
       (SELECT count(DISTINCT f.label)::INT FROM clean_fields f
        WHERE trim(f.label, (FROM blanks)) <> '') AS column_count
FROM cells
GROUP BY 1, 2, 3, 4, 5
QUALIFY filled IS NOT NULL
     OR count(*) OVER (PARTITION BY building_name, site_name, type_code, type_text) = 1
