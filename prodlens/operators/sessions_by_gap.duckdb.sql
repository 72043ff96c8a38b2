WITH marked AS (
  SELECT user_id, ts, event_name, session_id,
         coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS begins
  FROM clean_events
),
numbered AS (SELECT *, count_if(begins) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS n FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count_if(event_name = 'ai_query_submitted') AS n_ai_queries, count(DISTINCT session_id) AS n_client_sessions
FROM numbered GROUP BY user_id, n
