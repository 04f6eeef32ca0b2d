-- uses: split_lines, line_fields AS raw_fields, checked_fields
WITH records AS (
    SELECT table_name, file_name, line_no,
           map_from_entries(list((column_name, written))) AS texts,
           map_from_entries(list((column_name, as_time))) AS times,
           map_from_entries(list((column_name, as_boolean))) AS booleans
    FROM checked_fields
    GROUP BY ALL
)
SELECT * FROM split_lines LEFT JOIN records USING (table_name, file_name, line_no)
