WITH c AS (
  SELECT count_if(event_name = 'ai_query_submitted') AS q, count_if(event_name = 'ai_response_received') AS r,
         count_if(event_name = 'ai_response_rated') AS rt
  FROM clean_events
)
SELECT q AS ai_queries_total, r AS ai_responses_total,
       floor(100.0::DOUBLE * r / nullif(q, 0) * 100 + 0.5) / 100 AS response_rate_pct,
       floor(100.0::DOUBLE * rt / nullif(r, 0) * 100 + 0.5) / 100 AS rating_rate_pct,
       'Response and rating rates are reliability and feedback proxies, not satisfaction scores.' AS note
FROM c
