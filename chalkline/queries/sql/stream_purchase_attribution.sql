WITH events AS {{_events}}
SELECT purchase.event_id, purchase.user_id, purchase.course_id, purchase.ts, purchase.amount,
       click.event_id AS click_event_id, click.ts AS click_ts
FROM (FROM events WHERE event_type = 'purchase') AS purchase
LEFT JOIN (FROM events WHERE event_type = 'click') AS click
  ON click.user_id = purchase.user_id AND click.course_id = purchase.course_id
 AND click.ts BETWEEN purchase.ts - INTERVAL 1 HOUR AND purchase.ts
QUALIFY row_number() OVER (PARTITION BY purchase.event_id ORDER BY click.ts DESC, click.event_id DESC) = 1
