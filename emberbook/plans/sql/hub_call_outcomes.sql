WITH starts AS (
  SELECT run_id, thread_no, min(logged_at) AS started_at
  FROM hub_log WHERE thread_no <> 0 AND log_text = 'POST started' GROUP BY ALL),
ends AS (
  SELECT *, CASE WHEN log_text LIKE 'HTTP%' THEN try_cast(log_text[15:17] AS INT) END AS status_code
  FROM hub_log WHERE regexp_matches(log_text, '^(HTTP RESPONSE [0-9]{3}|Error:)'))
SELECT s.run_id, s.thread_no, started_at,
       CASE WHEN event_id IS NULL THEN 'unanswered'
            WHEN log_text LIKE 'Error:%' THEN 'error'
            WHEN status_code BETWEEN 200 AND 299 THEN 'ok'
            ELSE 'refused' END AS outcome,
       status_code, epoch_us(logged_at) - epoch_us(started_at) AS latency_us
FROM starts s
LEFT JOIN ends e ON e.run_id = s.run_id AND e.thread_no = s.thread_no AND logged_at >= started_at
QUALIFY row_number() OVER (PARTITION BY s.run_id, s.thread_no ORDER BY logged_at, event_id) = 1
