SELECT md5(user_id) AS user_key, * EXCLUDE (snapshot_at), true AS is_current
FROM ${valid_profiles}
WHERE snapshot_at IS NULL
