-- uses: plans.csv_rows
-- The typed data lines. Each note rides along in source_file, after which it breaks ties.
WITH notes AS (
    SELECT batch_id, source_file, line.line_no,
        nullif(line.fields[list_position([lower(name) FOR name IN header.fields], 'driver_note')], '') AS driver_note
    FROM csv_fields AS line JOIN csv_fields AS header USING (batch_id, source_file)
    WHERE header.is_header
)
SELECT csv_rows.* REPLACE ({'name': source_file, 'note': driver_note} AS source_file)
FROM csv_rows JOIN notes USING (batch_id, source_file, line_no)
