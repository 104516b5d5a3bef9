SELECT md5(to_json([city, state, country])::VARCHAR) AS location_key, city, state, country, region,
    count(*) AS user_count
FROM ${dim_users}
GROUP BY city, state, country, region
