SELECT
    channel_group || '|' || campaign AS campaign_key,
    CASE crm_type WHEN 'Contact' THEN user_pseudo_id END AS contact_key,
    CASE crm_type WHEN 'Lead' THEN user_pseudo_id END AS lead_key,
    min(if(reached_add_to_cart OR reached_purchase, 'Responded', 'Sent')) AS status
FROM crm_people JOIN shop_sessions USING (user_pseudo_id)
GROUP BY 1, 2, 3
