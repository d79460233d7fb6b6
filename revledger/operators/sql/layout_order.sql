-- Layout lines with their 0-based index within the block.
SELECT block, line_code, line_no, CAST(row_number() OVER (PARTITION BY block ORDER BY line_no, line_code) - 1 AS INTEGER) AS line_index
FROM report_layout
