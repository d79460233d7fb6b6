-- Posting rows matching the first term of the first rule.
SELECT posting_id, report_date, district, amount FROM m WHERE rule_no = 1 AND term_no = 1
