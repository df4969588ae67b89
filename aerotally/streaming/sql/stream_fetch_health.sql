SELECT dataset, date_trunc('hour', fetched_at) AS window_start, count(*) AS requests,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures, count(*) - count(http_status) AS timeouts,
       coalesce(sum(octet_length(body)) FILTER (http_status = 200), 0)::BIGINT AS ok_bytes
FROM api_responses GROUP BY ALL
