"""Feature engineering, data quality checks and preprocessing for student rosters."""
