-- Main line codes with group columns summed from unrounded district cells.
SELECT report_date, line_code, d14, d29, CAST(d14 + d29 AS DECIMAL(38,6)) AS west, d36, d41, d52,
       CAST(d14 + d29 + d36 + d41 + d52 AS DECIMAL(38,6)) AS total
FROM codes
