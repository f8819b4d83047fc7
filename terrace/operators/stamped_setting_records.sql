SELECT *, TIMESTAMP '2025-06-01' AS load_at_utc FROM raw_member_settings
