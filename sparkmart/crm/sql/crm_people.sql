WITH stages AS (
    SELECT user_pseudo_id, max(if(reached_checkout, 'Checkout', 'Add to cart')) AS stage
    FROM shop_sessions
    WHERE reached_checkout OR reached_add_to_cart
    GROUP BY 1
)
SELECT
    user_rfm_churn.*,
    acquisition_channel,
    latest_trend AS revenue_trend,
    if(latest_trend IS NULL, 'Lead', 'Contact') AS crm_type,
    stage AS highest_funnel_stage,
    md5(user_pseudo_id) AS sample_hash,
    rank() OVER (PARTITION BY crm_type ORDER BY sample_hash, user_pseudo_id) AS sample_rank,
    sample_rank <= if(crm_type = 'Lead', 200, 400) AS in_sample
FROM user_rfm_churn
JOIN user_acquisition USING (user_pseudo_id)
LEFT JOIN user_revenue_trend USING (user_pseudo_id)
LEFT JOIN stages USING (user_pseudo_id)
WHERE coalesce(latest_trend, stage) IS NOT NULL
