WITH changes AS (
  SELECT user_id, ts AS state_event_ts, bool_or(event_name = 'subscription_cancelled') AS cancelled
  FROM clean_events WHERE event_name IN ('subscription_started', 'subscription_cancelled') GROUP BY user_id, ts
)
SELECT c.*, CASE WHEN s.state_event_ts IS NULL THEN 'never' WHEN s.cancelled THEN 'cancelled' ELSE 'subscribed' END AS subscription_state, s.state_event_ts
FROM clean_events c ASOF LEFT JOIN changes s ON c.user_id = s.user_id AND c.ts > s.state_event_ts
