SELECT *
FROM (VALUES ('ga4-online-store', 'Online Customers', 'Customer', 'Retail'))
    AS account(account_key, name, type, industry)
