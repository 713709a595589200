WITH known AS (SELECT object_name || ':' || match_key[1] AS parent FROM sent_records),
checked AS (
    SELECT
        object_name,
        unnest(['repeated_key', 'too_long', 'broken_reference']) AS check_name,
        unnest([
            count(*) OVER (PARTITION BY object_name, match_key) > 1,
            too_long,
            'Account:' || lower(account_key) NOT IN (SELECT parent FROM known)
                OR 'Campaign:' || lower(campaign_key) NOT IN (SELECT parent FROM known)
                OR 'Contact:' || lower(contact_key) NOT IN (SELECT parent FROM known)
                OR 'Lead:' || lower(lead_key) NOT IN (SELECT parent FROM known)
                OR (object_name = 'CampaignMember' AND (contact_key IS NULL) = (lead_key IS NULL))
        ]) AS fails
    FROM sent_records
),
checks AS (
    SELECT *, unnest(['repeated_key', 'too_long', 'broken_reference']) AS check_name
    FROM unnest(['Campaign', 'Contact', 'Lead', 'Opportunity', 'CampaignMember']) o(object_name)
)
SELECT
    object_name, check_name,
    count(checked.check_name) AS checked_rows,
    count(*) FILTER (fails) AS failing_rows
FROM checks LEFT JOIN checked USING (object_name, check_name)
GROUP BY 1, 2
