WITH marked AS (
  SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY sender ORDER BY sent_at) + INTERVAL 30 MINUTE
              AS opens
  FROM json_messages WHERE sender IS NOT NULL AND sent_at IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sender ORDER BY sent_at) AS session_no
  FROM marked)
SELECT sender, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS message_count,
       count(*) FILTER (topic = 'inspection') AS inspection_count
FROM numbered
GROUP BY sender, session_no
