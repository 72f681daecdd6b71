"""End-to-end plans: the survey pipelines, flat sources, combined tables and analyses."""
