WITH delivered AS (
    SELECT campaign_id, spend_amount,
           try_strptime(trim(impression_ts), '%Y-%m-%d %H:%M:%S')::DATE AS day,
           if(ad_length_seconds > 0, coalesce(watched_seconds, 0) / ad_length_seconds * 100, 0)
               AS watched,
           if(clicked = 'Y', 1, 0) AS clicks
    FROM ad_impressions
    WHERE delivery_status = 'DELIVERED'
)
SELECT campaign_id, day,
       count(*) AS impressions,
       count(*) FILTER (watched >= 80) AS high_count,
       count(*) FILTER (watched >= 40 AND watched < 80) AS medium_count,
       count(*) FILTER (watched < 40) AS low_count,
       avg(clicks) AS click_rate,
       if(sum(clicks) = 0, 0, sum(spend_amount) / sum(clicks)) AS cost_per_click
FROM delivered
GROUP BY campaign_id, day
