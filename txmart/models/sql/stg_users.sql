SELECT * EXCLUDE (snapshot_at) REPLACE (TIMESTAMP '2025-10-01 02:00:00' AS ingested_at)
FROM ${described_profiles}
WHERE snapshot_at IS NULL
