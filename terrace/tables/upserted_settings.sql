SELECT user_id, newsletter, playback_speed
FROM setting_records
QUALIFY row_number() OVER (
    PARTITION BY user_id, CASE WHEN user_id IS NULL THEN run_of_two END
    ORDER BY run_of_two DESC, record_id DESC
) = 1
