SELECT value_id, field_id, coalesce(number, 0) AS int_value, number IS NULL AS defaulted
FROM (SELECT value_id, field_id,
             CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]+ *')
                  THEN try_cast(value_text AS INT) END AS number
      FROM field_value JOIN field_def USING (field_id)
      WHERE trim(field_kind, ' ') = 'number')
