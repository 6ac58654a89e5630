-- uses: active_tenants
SELECT *, DATE '2025-02-17' + unnest(range(44))::int AS sale_date
FROM active_tenants
