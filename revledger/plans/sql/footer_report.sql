-- Footer lines per date, zero-filled, exact kopecks.
SELECT report_date, CAST(position AS INTEGER) AS position, row_id AS line_code, label, d14, d29, d36, d41, d52
FROM grid WHERE block = 'footer'
