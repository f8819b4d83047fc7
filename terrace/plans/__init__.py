"""Jobs that read sources and keep the silver and gold tables up to date."""
