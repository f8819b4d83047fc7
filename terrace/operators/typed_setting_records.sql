SELECT record_id, raw.user_id AS user_id, updated_date, raw.plan_name AS plan_name, newsletter,
    playback_speed
FROM setting_records
