WITH marked AS (
  SELECT run_id, thread_no, epoch_us(logged_at) AS us,
         category = 1 AND thread_no <> 0 AND log_text = 'POST started' AS sent,
         category = 1 AND thread_no <> 0 AND log_text LIKE 'HTTP RESPONSE 2%' AS accepted,
         thread_no = 0 AND log_text ILIKE '%rtw%' AS heard
  FROM (SELECT DISTINCT * FROM hub_log))
SELECT run_id, count(DISTINCT thread_no) FILTER (sent) AS sent_count,
       count(DISTINCT thread_no) FILTER (accepted) AS accepted_count,
       count(*) FILTER (heard) AS heard_count, accepted_count - heard_count AS missing_count,
       min(us) FILTER (heard) - min(us) FILTER (sent) AS first_delivery_us,
       max(us) FILTER (heard) - min(us) FILTER (sent) AS last_delivery_us
FROM marked
GROUP BY run_id
HAVING sent_count > 0
