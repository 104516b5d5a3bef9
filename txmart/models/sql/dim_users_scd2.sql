SELECT md5(concat(user_id, '-', valid_from)) AS user_key, * EXCLUDE (valid_from, valid_to, scd_id),
    valid_from AS effective_date, valid_to AS end_date, valid_to IS NULL AS is_current
FROM ${int_users_snapshot}
