SELECT DISTINCT * FROM raw_views
