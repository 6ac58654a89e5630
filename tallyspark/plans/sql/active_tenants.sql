SELECT client_id, client_name, coalesce(offline_tables, []) AS offline
FROM tenants
WHERE is_active AND NOT is_deleted
