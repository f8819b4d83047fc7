SELECT report_id, "timestamp",
    CASE WHEN hour("timestamp") < 12 THEN 'morning'
        WHEN hour("timestamp") < 17 THEN 'afternoon' ELSE 'evening' END AS part_of_the_day
FROM player_views
