-- uses: extract_lines, agreed_columns
WITH headers AS (
    SELECT table_name, file_name,
           coalesce([lower(trim(name, ' "')) FOR name IN string_split(nullif(max(line_text) FILTER (line_no = 1), ''), ',')], []) AS names
    FROM extract_lines
    GROUP BY table_name, file_name
)
SELECT table_name, file_name,
       CASE WHEN names = agreed THEN 'ok' WHEN list_sort(names) = list_sort(agreed) THEN 'reordered' ELSE 'changed' END AS verdict,
       [name FOR name IN agreed IF NOT list_contains(names, name)] AS missing_columns,
       [name FOR name IN names IF NOT list_contains(agreed, name)] AS added_columns
FROM headers JOIN agreed_columns USING (table_name)
