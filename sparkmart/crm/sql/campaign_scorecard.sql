WITH won AS (
    SELECT campaign_key, count(*) AS n, sum(amount) AS amount FROM crm_opportunities GROUP BY 1
)
SELECT
    campaign_key, campaign_type, sessions,
    count(contact_key) AS contact_members,
    count(lead_key) AS lead_members,
    count(*) FILTER (m.status = 'Responded') AS responded,
    responded / nullif(contact_members + lead_members, 0) AS response_rate,
    ifnull(max(n), 0) AS opportunities,
    ifnull(max(amount), 0) AS won_amount
FROM crm_campaigns
LEFT JOIN crm_campaign_members m USING (campaign_key)
LEFT JOIN won USING (campaign_key)
GROUP BY 1, 2, 3
