"""Feature engineering and incremental updates for the weekly attendance log."""
