"""Data quality: declarative model tests and checks of the raw data against service level objectives (SLOs)."""
