-- The JSON lines that are envelopes, with their headers and their payload if it is an object.
WITH lines AS (
  SELECT message_id, received_at, try_cast(trim(body, (FROM blanks)) AS JSON) -> 'RTW' AS rtw
  FROM hub_message WHERE wire_format = 'json'),
envelopes AS (
  SELECT *, rtw ->> 'TIMESTAMP' AS stamp, try_cast(rtw ->> 'PAYLOAD' AS JSON) AS content
  FROM lines WHERE json_type(rtw) = 'OBJECT')
SELECT message_id, received_at,
       CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{3})?')
            THEN try_cast(stamp AS TIMESTAMP) END AS sent_at,
       coalesce(rtw ->> 'SENDER', rtw ->> 'SENTFROM') AS sender,
       coalesce(rtw ->> 'RECEIVER', rtw ->> 'MOTTAKER') AS receiver,
       coalesce(rtw ->> 'TOPIC', rtw ->> 'TEMA') AS topic,
       rtw ->> 'REFID' AS ref_id,
       json_type(rtw -> 'PAYLOAD') AS payload_type,
       CASE WHEN json_type(content) = 'OBJECT' THEN content END AS payload
FROM envelopes
