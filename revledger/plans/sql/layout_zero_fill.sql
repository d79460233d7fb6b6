-- Every main layout line on every report date, zeros where nothing matched.
SELECT d.report_date, l.line_code, l.label, l.line_no,
       CAST(coalesce(p.k14, 0) AS DECIMAL(38,6)) AS d14, CAST(coalesce(p.k29, 0) AS DECIMAL(38,6)) AS d29,
       CAST(coalesce(p.k36, 0) AS DECIMAL(38,6)) AS d36, CAST(coalesce(p.k41, 0) AS DECIMAL(38,6)) AS d41,
       CAST(coalesce(p.k52, 0) AS DECIMAL(38,6)) AS d52
FROM dates d CROSS JOIN (SELECT * FROM lo WHERE block = 'main') l
LEFT JOIN ltp p ON p.report_date = d.report_date AND p.line_code = l.line_code
