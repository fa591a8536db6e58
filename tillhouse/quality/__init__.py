"""Data quality stage: validates raw rows and writes the validated tables and the exception log."""
