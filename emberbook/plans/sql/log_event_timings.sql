SELECT event_id, run_id, thread_no, row_number() OVER run AS seq_no,
       coalesce(epoch_us(logged_at) - epoch_us(lag(logged_at) OVER run), 0) AS since_previous_us,
       epoch_us(logged_at) - epoch_us(first(logged_at) OVER run) AS since_start_us
FROM (SELECT DISTINCT * FROM hub_log)
WINDOW run AS (PARTITION BY run_id ORDER BY logged_at, event_id)
