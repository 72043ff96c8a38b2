SELECT experiment_group, n_users, n_activated FROM arm_rows
