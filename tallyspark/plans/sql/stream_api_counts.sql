-- uses: api_retry_collapse
SELECT * FROM api_retry_collapse
