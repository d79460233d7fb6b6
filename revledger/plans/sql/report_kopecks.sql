-- The whole report before rounding: every row with exact kopeck cells and group columns.
SELECT report_date, block, CAST(position AS INTEGER) AS position, row_kind, row_id, label,
       d14, d29, CAST(d14 + d29 AS DECIMAL(38,6)) AS west, d36, d41, d52,
       CAST(d14 + d29 + d36 + d41 + d52 AS DECIMAL(38,6)) AS total
FROM grid
