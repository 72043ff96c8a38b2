SELECT user_id, CAST(ts AS DATE) AS date, count(*) AS n_events, count(DISTINCT session_id) AS n_sessions,
       count_if(event_name = 'ai_query_submitted') AS ai_events
FROM clean_events GROUP BY user_id, CAST(ts AS DATE)
