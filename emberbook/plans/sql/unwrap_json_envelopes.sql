SELECT message_id, sent_at, sender, receiver, topic, ref_id,
       CASE WHEN coalesce(payload_type, 'NULL') = 'NULL' THEN 'missing'
            WHEN payload IS NULL THEN 'invalid'
            WHEN payload_type = 'OBJECT' THEN 'object'
            ELSE 'string' END AS payload_form,
       CASE WHEN payload IS NOT NULL THEN coalesce(entries, 0)::INT END AS entry_count
FROM json_messages
LEFT JOIN (SELECT message_id, count(*) AS entries FROM payload_entries GROUP BY 1)
  USING (message_id)
