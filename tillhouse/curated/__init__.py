"""Build the star schema and customer profiles from validated tables."""
