WITH sent AS (SELECT * FROM sent_records WHERE applies AND object_name = 'CampaignMember')
SELECT
    record_id,
    ifnull(held.campaign_key, sent.campaign_key) AS campaign_key,
    ifnull(held.contact_key, sent.contact_key) AS contact_key,
    ifnull(held.lead_key, sent.lead_key) AS lead_key,
    if(record_id IS NULL, sent.status, held.status) AS status,
    if(record_id IS NULL, 'inserted', if(applies, 'already_member', 'kept')) AS action
FROM org_members held
FULL JOIN sent ON match_key IS NOT DISTINCT FROM
    [lower(held.campaign_key), lower(held.contact_key), lower(held.lead_key)]
