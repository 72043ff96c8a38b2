SELECT 'clean_events' AS "table", count(*) AS n_rows FROM clean_events
UNION ALL SELECT 'user_daily_activity', count(*) FROM (SELECT DISTINCT user_id, CAST(ts AS DATE) FROM clean_events)
UNION ALL SELECT 'user_features', count(*) FROM user_features
