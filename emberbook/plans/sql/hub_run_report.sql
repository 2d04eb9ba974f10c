WITH shown AS (
  SELECT run_id, thread_no,
         row_number() OVER (PARTITION BY run_id, thread_no = 0 ORDER BY seq_no) AS row_no,
         seq_no || ': ' || since_previous_us || ' &micro;s - ' || since_start_us || ' &micro;s'
           AS timing,
         log_text.replace('<', '&lt;').replace('>', '&gt;')
           .regexp_replace('æ|Ã¦', '&aelig;', 'g').regexp_replace('Æ|Ã†|Ã&#134;', '&AElig;', 'g')
           .regexp_replace('ø|Ã¸', '&oslash;', 'g').regexp_replace('Ø|Ã˜|Ã&#152;', '&Oslash;', 'g')
           .regexp_replace('å|Ã¥', '&aring;', 'g').regexp_replace('Å|Ã…|Ã&#133;', '&Aring;', 'g')
           AS html
  FROM log_event_timings
  JOIN (SELECT DISTINCT event_id, log_text FROM hub_log) USING (event_id))
SELECT run_id, row_no, coalesce('Thread:' || s.thread_no, '') AS sender_key,
       coalesce(s.html, '') AS sender_text, coalesce(s.timing, '') AS sender_timing,
       coalesce(l.html, '') AS listener_text, coalesce(l.timing, '') AS listener_timing
FROM (FROM shown WHERE thread_no <> 0) s
FULL JOIN (FROM shown WHERE thread_no = 0) l USING (run_id, row_no)
