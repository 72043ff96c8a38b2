WITH f AS (
  SELECT count(*) AS n, count_if(activated) AS act, count_if(ai_adopter) AS adopters, count_if(subscribed) AS subs,
         avg(CASE WHEN ai_adopter THEN ai_query_count END) AS avg_q
  FROM user_features
),
d AS (SELECT avg(dau) AS dau_avg FROM (SELECT CAST(ts AS DATE) AS date, count(DISTINCT user_id) AS dau
                                        FROM clean_events GROUP BY 1)),
q AS (SELECT count(*) AS queries FROM clean_events WHERE event_name = 'ai_query_submitted'),
u AS (SELECT count(*) AS new_users FROM app_users)
SELECT u.new_users,
       floor(100.0::DOUBLE * f.act / nullif(f.n, 0) * 100 + 0.5) / 100 AS onboarding_completion_rate_pct,
       floor(d.dau_avg * 10 + 0.5) / 10 AS dau_avg,
       floor(q.queries::DOUBLE / nullif(u.new_users, 0) * 100 + 0.5) / 100 AS ai_interactions_per_user,
       floor(100.0::DOUBLE * f.adopters / nullif(f.n, 0) * 100 + 0.5) / 100 AS ai_feature_penetration_pct,
       floor(100.0::DOUBLE * f.subs / nullif(f.n, 0) * 100 + 0.5) / 100 AS free_to_paid_conversion_pct,
       floor(100.0::DOUBLE * f.adopters / nullif(f.n, 0) * 100 + 0.5) / 100 AS ai_adoption_pct,
       floor(f.avg_q * 100 + 0.5) / 100 AS avg_ai_queries_per_adopter,
       'Signup conversion is not measured: visits before signup are not in the event log.' AS signup_conversion_note
FROM u, f, d, q
