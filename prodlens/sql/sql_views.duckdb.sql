SELECT 'users' AS view, count(*) AS n_rows FROM app_users
UNION ALL SELECT 'events', count(*) FROM clean_events
UNION ALL SELECT 'user_features', count(*) FROM user_features
UNION ALL SELECT 'user_daily_activity', count(*) FROM (SELECT DISTINCT user_id, CAST(ts AS DATE) FROM clean_events)
