WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS requests,
           coalesce(http_status = 200 AND try(decode(body)) IS NOT NULL, false) AS landed
    FROM api_responses
)
SELECT url, requests, response_id, http_status, landed,
       CASE WHEN landed THEN octet_length(body) END AS body_bytes,
       CASE WHEN landed THEN sha256(body) END AS body_sha256
FROM numbered
QUALIFY row_number() OVER (PARTITION BY url ORDER BY landed DESC, if(landed, requests, -requests)) = 1
