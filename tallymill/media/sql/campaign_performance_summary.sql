SELECT campaign_id, campaign_name,
       count(impression_id) AS impression_count,
       sum(spend_amount) AS total_spend,
       count(*) FILTER (clicked = 'Y') AS click_count
FROM ad_impressions JOIN ad_campaigns USING (campaign_id)
WHERE delivery_status = 'DELIVERED'
GROUP BY ALL
