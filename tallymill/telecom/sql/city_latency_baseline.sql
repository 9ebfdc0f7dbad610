WITH RECURSIVE passes (city, total, kept) AS (
    SELECT city, count(*), list(latency_ms)
    FROM telecom_usage WHERE latency_ms IS NOT NULL GROUP BY city
    UNION ALL
    SELECT city, total, [x FOR x IN kept IF abs(x - mean) <= 3 * deviation + 1e-9] AS clipped
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes)
    WHERE len(clipped) < len(kept)
)
SELECT city,
       len(kept) AS kept_count,
       total - len(kept) AS removed_count,
       list_avg(kept) AS baseline_ms,
       list_avg(kept) + 3 * list_stddev_pop(kept) AS upper_limit_ms
FROM passes
QUALIFY row_number() OVER (PARTITION BY city ORDER BY len(kept)) = 1
