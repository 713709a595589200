WITH members AS (
    SELECT 'win_back' AS audience_type, rfm_segment AS audience, *
    FROM crm_contacts WHERE is_lapsed_purchaser
    UNION ALL
    SELECT 'cross_sell', next_best_category, *
    FROM crm_contacts WHERE next_best_category IS NOT NULL
)
SELECT
    audience_type, audience,
    count(*) AS contacts,
    count(*) FILTER (is_churned) AS churned_contacts,
    sum(lifetime_revenue) AS lifetime_revenue,
    first(acquisition_channel ORDER BY peers DESC, acquisition_channel) AS top_channel
FROM (
    SELECT *, count(*) OVER (PARTITION BY audience_type, audience, acquisition_channel) AS peers
    FROM members
)
GROUP BY 1, 2
