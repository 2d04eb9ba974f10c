SELECT message_id, packed, split_part(packed, '@@@@', 1) AS code,
       split_part(packed, '@@@@', 2) AS code_text
FROM (SELECT message_id, coalesce(trim(payload ->> 'service_state', (FROM blanks)), '') AS packed
      FROM json_messages WHERE topic = 'inspection' AND payload IS NOT NULL)
