-- Postings and money caught by every term, zeros for terms catching nothing.
SELECT t.rule_no, CAST(t.term_no AS INTEGER) AS term_no, t.line_code, t.valid,
       CAST(count(m.rule_no) AS BIGINT) AS matched_postings,
       CAST(coalesce(sum(CAST(m.amount AS DECIMAL(38,0))), 0) AS DECIMAL(38,0)) AS matched_amount,
       CAST(coalesce(sum(CAST(m.amount AS DECIMAL(38,0))), 0) * t.coef AS DECIMAL(38,6)) AS weighted
FROM terms t LEFT JOIN m ON m.rule_no = t.rule_no AND m.term_no = t.term_no
GROUP BY t.rule_no, t.term_no, t.line_code, t.valid, t.coef
