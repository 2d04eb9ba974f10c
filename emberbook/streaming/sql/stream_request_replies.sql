SELECT q.message_id, q.ref_id, count(r.message_id) AS reply_count,
       first(r.message_id ORDER BY r.sent_at, r.message_id) AS reply_message_id,
       epoch_ms(min(r.sent_at)) - epoch_ms(q.sent_at) AS wait_ms
FROM (FROM json_messages WHERE topic = 'queryrequest' AND sent_at IS NOT NULL) q
LEFT JOIN (FROM json_messages WHERE topic = 'queryresult') r
  ON r.ref_id = q.ref_id AND r.receiver = q.sender
 AND r.sent_at BETWEEN q.sent_at AND q.sent_at + INTERVAL 1 HOUR
GROUP BY q.message_id, q.ref_id, q.sent_at
