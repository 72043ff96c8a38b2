SELECT floor(100.0::DOUBLE * count_if(ai_adopter) / nullif(count(*), 0) * 100 + 0.5) / 100 AS ai_adoption_pct,
       count_if(ai_adopter) AS n_adopters,
       floor(avg(CASE WHEN ai_adopter THEN ai_query_count END) * 100 + 0.5) / 100 AS avg_queries_per_adopter
FROM user_features
