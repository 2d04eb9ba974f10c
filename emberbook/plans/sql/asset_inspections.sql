-- The inspection messages that have a sent time and name an existing asset.
SELECT message_id, sent_at, payload, a.* REPLACE (rtrim(a.type_code, ' ') AS type_code)
FROM json_messages
JOIN asset a ON a.asset_id::VARCHAR = (payload ->> 'asset_id')
WHERE topic = 'inspection' AND sent_at IS NOT NULL
