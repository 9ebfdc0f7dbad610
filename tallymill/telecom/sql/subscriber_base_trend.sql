WITH active AS (
    SELECT DISTINCT user_id, try_strptime(trim(event_date), '%Y-%m-%d')::DATE AS seen
    FROM telecom_usage
    WHERE user_id IS NOT NULL AND seen IS NOT NULL
), marked AS (
    SELECT *, seen = min(seen) OVER (PARTITION BY user_id) AS is_first FROM active
)
SELECT event_date,
       count(*) FILTER (seen = event_date AND is_first) AS new_users,
       count(*) FILTER (seen = event_date) AS daily_users,
       count(DISTINCT user_id) FILTER (seen > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT seen AS event_date FROM active)
JOIN marked ON seen BETWEEN event_date - 29 AND event_date
GROUP BY event_date
