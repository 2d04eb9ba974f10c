WITH saves AS (
  SELECT value_id, asset_id, field_id, lag(value_id) OVER cell AS previous_value_id,
         rtrim(lag(value_text) OVER cell, ' ') AS old_value, rtrim(value_text, ' ') AS new_value
  FROM field_value
  WHERE asset_id IS NOT NULL AND field_id IS NOT NULL
  WINDOW cell AS (PARTITION BY asset_id, field_id ORDER BY value_id))
SELECT value_id, asset_id, field_id, previous_value_id,
       (row_number() OVER (PARTITION BY asset_id, field_id ORDER BY value_id))::INT AS change_no,
       old_value, new_value
FROM saves
WHERE previous_value_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
