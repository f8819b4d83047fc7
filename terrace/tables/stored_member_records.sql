SELECT * EXCLUDE (run_of_two, run_of_three, raw) FROM member_records
