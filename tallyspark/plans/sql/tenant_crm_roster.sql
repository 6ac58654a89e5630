SELECT client_id, crm_name, client_name,
       min(credential_id) AS credential_id,
       arg_min(crm_id, credential_id) AS crm_id,
       count(*) AS credentials,
       CASE WHEN (is_active AND NOT is_deleted) IS NOT TRUE THEN 'inactive'
            WHEN client_id IN (10000, 10027) THEN 'demo'
            WHEN crm_name NOT IN ('idlist', 'nested', 'totals', 'flagged') THEN 'unsupported'
            ELSE 'checked' END AS selection
FROM crm_credentials
JOIN tenants USING (client_id)
GROUP BY client_id, crm_name, client_name, is_active, is_deleted
