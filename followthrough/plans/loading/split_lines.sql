-- uses: extract_lines, agreed_columns
-- A line is well formed if the fields found in it, each with its comma, put the whole line together again.
SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),') AS fields,
       len(fields) = len(agreed) AND array_to_string(fields, '') = line_text || ',' AS well_formed
FROM extract_lines JOIN agreed_columns USING (table_name)
WHERE line_no > 1
