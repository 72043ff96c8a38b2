SELECT device AS value, count(*) AS n_users FROM app_users WHERE device IS NOT NULL GROUP BY device
