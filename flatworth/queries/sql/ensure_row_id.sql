SELECT line_id, file_name, row_number() OVER (ORDER BY line_id) - 1 AS id
FROM csv_lines
WHERE dataset = 'test' AND is_good
