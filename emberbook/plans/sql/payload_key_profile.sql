SELECT topic, payload_key, count(*) AS entry_count,
       count(*) FILTER (entry_type = 'VARCHAR') AS string_count,
       count(*) FILTER (entry_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_count,
       count(*) FILTER (entry_type = 'BOOLEAN') AS boolean_count,
       count(*) FILTER (entry_type IN ('OBJECT', 'ARRAY')) AS nested_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM payload_entries
GROUP BY ALL
