-- uses: active_tenant_days
SELECT *
FROM active_tenant_days
JOIN (SELECT DISTINCT client_id, crm_name FROM crm_credentials) USING (client_id)
