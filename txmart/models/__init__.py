"""Models that transform raw data into the star schema: staging, intermediate tables, snapshots, dimensions and facts."""
