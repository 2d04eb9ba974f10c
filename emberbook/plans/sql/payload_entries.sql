-- The members of JSON payloads that have a non-blank key and a value.
SELECT message_id, received_at, topic, e.key AS payload_key, e.value ->> '$' AS entry_text,
       e.type AS entry_type
FROM json_messages, json_each(payload) e
WHERE trim(e.key, (FROM blanks)) <> '' AND e.type <> 'NULL'
