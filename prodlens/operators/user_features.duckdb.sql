SELECT * FROM user_features
