SELECT
    acquisition_channel, highest_funnel_stage,
    count(*) AS people,
    count(*) FILTER (transactions = 0) AS leads,
    count(*) FILTER (transactions = 0 AND NOT is_churned) AS reachable_leads,
    leads / people AS abandonment_rate
FROM crm_people
WHERE highest_funnel_stage IS NOT NULL
GROUP BY 1, 2
