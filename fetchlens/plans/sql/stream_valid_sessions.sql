SELECT * FROM ${valid_sessions}
