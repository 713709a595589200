SELECT
    user_pseudo_id,
    'ga4-online-store' AS account_key,
    'GA4 Customer ' || sample_hash[:8] AS last_name,
    'Web' AS lead_source,
    acquisition_channel, first_seen_date, last_seen_date, last_purchase_date, sessions,
    transactions,
    round(revenue_usd, 2) AS lifetime_revenue,
    recency_score, frequency_score, monetary_score, rfm_segment, revenue_trend, is_churned,
    is_lapsed_purchaser, offer.next_best_category,
    round(100 * probability, 2) AS next_best_category_probability
FROM crm_people JOIN next_best_category offer USING (user_pseudo_id)
