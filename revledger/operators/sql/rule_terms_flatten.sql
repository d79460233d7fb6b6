-- One row per rule term, wildcards null and coefficients defaulted to 1.
SELECT rule_no, CAST(term_no AS INTEGER) AS term_no, line_code, budget, section, chapter, paragraph, item, district, coef, valid
FROM terms
