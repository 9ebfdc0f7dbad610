WITH totals AS (
    SELECT campaign_id, campaign_name,
           round(sum(spend_amount), 4) AS total_spend,
           count(impression_id) AS impression_count,
           count(*) FILTER (clicked = 'Y') AS click_count
    FROM ad_impressions JOIN ad_campaigns USING (campaign_id)
    WHERE delivery_status = 'DELIVERED'
    GROUP BY ALL
)
SELECT row_number() OVER (
           ORDER BY total_spend DESC, campaign_id, campaign_name NULLS FIRST
       )::INTEGER AS position,
       *
FROM totals
QUALIFY position <= 5
