WITH per_user AS (
  SELECT user_id, count(DISTINCT session_id) AS n_sessions, count(*) AS n_events,
         count(DISTINCT CAST(ts AS DATE)) AS n_active_days, count_if(event_name = 'project_created') AS n_projects,
         count_if(event_name = 'document_uploaded') AS n_documents
  FROM clean_events GROUP BY user_id
)
SELECT f.*, CAST(coalesce(p.n_sessions, 0) AS BIGINT) AS n_sessions, CAST(coalesce(p.n_events, 0) AS BIGINT) AS n_events,
       CAST(coalesce(p.n_active_days, 0) AS BIGINT) AS n_active_days, CAST(coalesce(p.n_projects, 0) AS BIGINT) AS n_projects,
       CAST(coalesce(p.n_documents, 0) AS BIGINT) AS n_documents
FROM user_features f LEFT JOIN per_user p ON f.user_id = p.user_id
