-- Weighted term sums: coef x sum of matched amounts per date, term and district.
SELECT report_date, rule_no, term_no, any_value(line_code) AS line_code, district,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,0))), 0) * any_value(coef) AS DECIMAL(38,6)) AS amount
FROM m GROUP BY report_date, rule_no, term_no, district
