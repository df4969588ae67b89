WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) AS age FROM api_responses
)
SELECT url, arg_min(response_id, age) AS response_id, max(fetched_at) AS fetched_at,
       count(*) AS good_responses, count(DISTINCT body) AS versions,
       list(body ORDER BY age)[1] IS DISTINCT FROM list(body ORDER BY age)[2] AS changed, min(age) > 1 AS failing
FROM turns
WHERE http_status = 200 AND content_type IN ('text/csv', 'application/json') AND octet_length(body) > 0
GROUP BY url
