"""Transform the raw exports into the cleaned star schema and report their data quality issues."""
