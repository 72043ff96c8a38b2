SELECT c.* FROM clean_events c WHERE c.user_id IN (SELECT user_id FROM app_users WHERE device IS NOT NULL)
