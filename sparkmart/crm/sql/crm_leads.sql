SELECT
    user_pseudo_id,
    'GA4 Visitor ' || sample_hash[:8] AS last_name,
    'Individual' AS company,
    'Web' AS lead_source,
    'Open - Not Contacted' AS status,
    acquisition_channel, highest_funnel_stage, first_seen_date, last_seen_date, sessions, is_churned
FROM crm_people
WHERE transactions = 0
