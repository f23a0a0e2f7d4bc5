records AS (
    SELECT line_id, file_name, line AS text FROM archive_lines WHERE trim(line, ' ') <> ''
)
