-- uses: daily_verification_run
SELECT client_id, timezone, s.data_verified AS previous_verified,
       coalesce(all_passed, s.data_verified) AS data_verified, all_passed IS NOT NULL AS updated
FROM tenant_status AS s
LEFT JOIN (
    SELECT client_id, bool_and(is_verified) AS all_passed FROM daily_verification_run GROUP BY ALL
) USING (client_id)
