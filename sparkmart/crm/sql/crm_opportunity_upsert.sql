WITH sent AS (SELECT * FROM sent_records WHERE applies AND object_name = 'Opportunity')
SELECT
    record_id,
    ifnull(held.transaction_key, sent.transaction_key) AS transaction_key,
    ifnull(sent.contact_key, held.contact_key) AS contact_key,
    ifnull(sent.campaign_key, held.campaign_key) AS campaign_key,
    ifnull(sent.stage_name, held.stage_name) AS stage_name,
    ifnull(sent.close_date, held.close_date) AS close_date,
    ifnull(sent.amount, held.amount) AS amount,
    ifnull(sent.item_quantity, held.item_quantity) AS item_quantity,
    owner_team,
    if(record_id IS NULL, 'inserted', if(applies, 'updated', 'kept')) AS action
FROM org_opportunities held FULL JOIN sent ON match_key[1] = lower(held.transaction_key)
