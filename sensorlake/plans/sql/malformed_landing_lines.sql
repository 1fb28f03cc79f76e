-- Non-empty landing lines that are not one complete JSON object.
SELECT received, file, line_no, line FROM reading_lines
WHERE length(line) > 0 AND NOT coalesce(json_valid(line) AND try(json_type(line)) = 'OBJECT', false)
