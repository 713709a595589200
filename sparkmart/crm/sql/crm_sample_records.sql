WITH records(object_name, record_key, person_key) AS (
    SELECT crm_type, user_pseudo_id, user_pseudo_id FROM crm_people
    UNION ALL SELECT 'Campaign', campaign_key, NULL FROM crm_campaigns
    UNION ALL SELECT 'Opportunity', transaction_key, contact_key FROM crm_opportunities
    UNION ALL SELECT 'CampaignMember', campaign_key, ifnull(contact_key, lead_key)
    FROM crm_campaign_members
)
SELECT *
FROM records
WHERE person_key IS NULL OR person_key IN (SELECT user_pseudo_id FROM crm_people WHERE in_sample)
