SELECT u.user_id, CASE WHEN s.user_id IS NOT NULL THEN 'pro' ELSE 'free' END AS plan
FROM app_users u
LEFT JOIN (SELECT DISTINCT user_id FROM app_events WHERE event_name = 'subscription_started' AND user_id IS NOT NULL) s
  ON u.user_id = s.user_id
