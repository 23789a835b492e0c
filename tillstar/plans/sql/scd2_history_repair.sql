SELECT * FROM repaired_keys
