-- uses: split_lines
SELECT table_name, file_name, line_no, column_name,
       if(starts_with(field, '"'), replace(field[2:-3], '""', '"'), nullif(left(field, -1), '')) AS written
FROM (SELECT *, unnest(agreed) AS column_name, unnest(fields) AS field FROM split_lines WHERE well_formed)
