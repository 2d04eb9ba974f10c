SELECT message_id, topic, payload_key, payload_key || ' :  ' || entry_text AS text_line
FROM payload_entries
WHERE topic IS NOT NULL
