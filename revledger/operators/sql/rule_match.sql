-- Every matching (posting row, valid term) pair.
SELECT posting_id, rule_no, CAST(term_no AS INTEGER) AS term_no, line_code, report_date, district, amount, coef FROM m
