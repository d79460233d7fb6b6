-- Line totals of footer lines only.
SELECT report_date, line_code, district,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,0)) * coef), 0) AS DECIMAL(38,6)) AS amount
FROM m WHERE line_code IN (SELECT line_code FROM report_layout WHERE block = 'footer')
GROUP BY report_date, line_code, district
