"""Data sources: Parquet datasets, the landing directory, PDF statements and the message topic."""
