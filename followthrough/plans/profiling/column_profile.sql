-- uses: source_cells, agreed_columns
WITH counted AS (
    SELECT table_name, column_name, value, count(*) AS holders FROM source_cells GROUP BY ALL
    UNION ALL
    SELECT table_name, unnest(agreed), NULL, 0 FROM agreed_columns
)
SELECT table_name, column_name, sum(holders)::BIGINT AS row_count,
       (sum(holders) FILTER (value IS NULL))::BIGINT AS null_count, count(value) AS distinct_count,
       coalesce(max(holders) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY table_name, column_name
