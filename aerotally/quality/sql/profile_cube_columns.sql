WITH stacked AS (
    SELECT 'airport_obs' AS table_name, dataset, unnest(json_keys(to_json(t))) AS column_name,
           unnest(range(20)) AS column_index, unnest(json_extract_string(to_json(t), '$.*')) AS member_value
    FROM airport_obs t
    UNION ALL
    SELECT 'territory_obs', dataset, unnest(json_keys(to_json(t))), unnest(range(20)),
           unnest(json_extract_string(to_json(t), '$.*'))
    FROM territory_obs t
)
SELECT table_name, dataset, column_name, column_index::INTEGER AS column_index,
       if(column_name = 'obs_value', 'bigint', 'string') AS data_type, count(*) AS row_count,
       count(member_value) AS non_null_count, count(DISTINCT [member_value]) AS distinct_count
FROM stacked GROUP BY ALL
