-- Line totals: sum over a line's terms of coef x matched amounts, per date and district.
SELECT report_date, line_code, district,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,0)) * coef), 0) AS DECIMAL(38,6)) AS amount
FROM m GROUP BY report_date, line_code, district
