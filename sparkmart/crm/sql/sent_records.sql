-- All outgoing records, each with its key as the CRM sees it and whether a load applies it.
WITH records AS (
    SELECT 'Account' AS object_name, [account_key] AS spelled, * FROM crm_accounts
    UNION ALL BY NAME
    SELECT 'Campaign' AS object_name, [campaign_key] AS spelled, * FROM crm_campaigns
    UNION ALL BY NAME
    SELECT 'Contact' AS object_name, [user_pseudo_id] AS spelled, * FROM crm_contacts
    UNION ALL BY NAME
    SELECT 'Lead' AS object_name, [user_pseudo_id] AS spelled, * FROM crm_leads
    UNION ALL BY NAME
    SELECT 'Opportunity' AS object_name, [transaction_key] AS spelled, * FROM crm_opportunities
    UNION ALL BY NAME
    SELECT 'CampaignMember' AS object_name, [campaign_key, contact_key, lead_key] AS spelled, *
    FROM crm_campaign_members
),
measured AS (
    SELECT
        *,
        list_transform(spelled, lambda part: lower(part)) AS match_key,
        greatest(0, length(campaign_key), length(campaign), length(transaction_key)) > 255
            OR greatest(
                0, length(user_pseudo_id), length(contact_key), length(lead_key),
                length(next_best_category)
            ) > 100 AS too_long
    FROM records
)
SELECT
    *,
    NOT too_long AND 1 = rank() OVER (
        PARTITION BY object_name, match_key ORDER BY too_long, spelled
    ) AS applies
FROM measured
