-- Main-block rows numbered from 1 per date.
SELECT report_date, CAST(position AS INTEGER) AS position, row_kind, row_id FROM grid WHERE block = 'main'
