"""Bronze, silver and gold tables for a video-course service, on PySpark."""
