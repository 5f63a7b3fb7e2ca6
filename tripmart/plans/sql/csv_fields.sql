-- Each header and non-blank data line as a list of unquoted fields.
SELECT
    batch_id, source_file, line_no,
    line_no = min(line_no) OVER (PARTITION BY batch_id, source_file) AS is_header,
    [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1)
    ] AS fields
FROM trip_file_lines
QUALIFY is_header OR regexp_matches(line_text, '\S')
