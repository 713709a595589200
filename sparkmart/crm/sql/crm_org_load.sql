WITH objects(object_name, load_order) AS (
    VALUES ('Account', 1), ('Campaign', 2), ('Contact', 3), ('Lead', 4), ('Opportunity', 5),
        ('CampaignMember', 6)
),
held(kind, held_key) AS (
    SELECT 'Campaign', [lower(campaign_key)] FROM org_campaigns
    UNION SELECT object_name, [lower(user_pseudo_id)] FROM org_people
    UNION SELECT 'Opportunity', [lower(transaction_key)] FROM org_opportunities
    UNION SELECT 'CampaignMember', [lower(campaign_key), lower(contact_key), lower(lead_key)]
    FROM org_members
),
outcomes AS (
    SELECT
        object_name,
        load_order,
        ifnull(load_order <= min(load_order) FILTER (too_long) OVER (), true) AS attempted,
        CASE
            WHEN NOT attempted OR applies IS NULL THEN NULL
            WHEN too_long THEN 'failed'
            WHEN NOT applies THEN 'skipped'
            WHEN kind IS NULL THEN 'inserted'
            ELSE if(kind = 'CampaignMember', 'skipped', 'updated')
        END AS outcome
    FROM objects
    LEFT JOIN sent_records USING (object_name)
    LEFT JOIN held ON kind = object_name AND held_key IS NOT DISTINCT FROM match_key
)
SELECT
    object_name,
    load_order::BIGINT AS load_order,
    attempted,
    count(outcome) AS sent,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'updated') AS updated,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'failed') AS failed
FROM outcomes
GROUP BY 1, 2, 3
