WITH heard AS (
  SELECT DISTINCT run_id, event_id, try_cast(trim(log_text, (FROM blanks)) AS JSON) -> 'RTW' AS rtw
  FROM hub_log WHERE thread_no = 0),
payloads AS (
  SELECT run_id, event_id, coalesce(rtw ->> 'TOPIC', rtw ->> 'TEMA') AS topic,
         try_cast(rtw ->> 'PAYLOAD' AS JSON) AS payload
  FROM heard WHERE json_type(rtw) = 'OBJECT')
SELECT run_id, event_id, topic, e.key AS payload_key,
       trim((e.value ->> '$').replace('Ã¦', 'æ').replace('Ã¸', 'ø').replace('Ã¥', 'å')
            .replace('Ã&#134;', 'Æ').replace('Ã&#152;', 'Ø').replace('Ã&#133;', 'Å'),
            (FROM blanks)) AS payload_text
FROM payloads, json_each(payload) e
WHERE json_type(payload) = 'OBJECT' AND trim(e.key, (FROM blanks)) <> '' AND e.type <> 'NULL'
