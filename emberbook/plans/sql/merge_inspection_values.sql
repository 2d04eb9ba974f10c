WITH proposals AS (
  SELECT asset_id, tag, message_id, is_coded, trim(entry_text, (FROM blanks)) AS reported
  FROM asset_inspections i
  JOIN payload_entries USING (message_id)
  JOIN (SELECT type_code, tag, bool_or(is_coded) AS is_coded FROM clean_fields GROUP BY ALL) t
    ON t.type_code = i.type_code AND t.tag = payload_key
  QUALIFY row_number() OVER (PARTITION BY asset_id, tag ORDER BY sent_at DESC, message_id DESC) = 1)
SELECT asset_id, tag, coalesce(proposed, value_text) AS value_text, message_id,
       CASE WHEN message_id IS NULL THEN 'kept'
            WHEN value_id IS NULL THEN 'inserted'
            WHEN proposed = stored.value_text THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM (SELECT * FROM current_values WHERE tag IS NOT NULL) stored
FULL JOIN (SELECT *, if(is_coded, split_part(reported, '@@@@', 1), reported) AS proposed
           FROM proposals) USING (asset_id, tag)
