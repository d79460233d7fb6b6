-- (posting, line) pairs matched by two or more terms of the line.
SELECT posting_id, line_code, CAST(count(*) AS INTEGER) AS terms, CAST(sum(coef) AS DECIMAL(18,6)) AS coef_sum
FROM (SELECT DISTINCT posting_id, line_code, rule_no, term_no, coef FROM m)
GROUP BY posting_id, line_code HAVING count(*) >= 2
