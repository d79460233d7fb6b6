-- Shared opening of the allocation statements: flattened terms and matched posting rows.
WITH terms AS (
    SELECT rule_no, line_code, term_no,
           t.budget AS budget, CAST(t.section AS VARCHAR) AS section, t.chapter AS chapter,
           t.paragraph AS paragraph, t.item AS item, t.district AS district,
           CAST(coalesce(t.coef, 1) AS DECIMAL(9,6)) AS coef,
           (t.budget IS NOT NULL AND t.chapter IS NOT NULL) AS valid
    FROM (SELECT rule_no, line_code, unnest(terms) AS t, generate_subscripts(terms, 1) AS term_no FROM rule_book)
),
p AS (
    SELECT l.*, tr.district FROM ledger_postings l JOIN treasuries tr ON tr.treasury = l.treasury
),
m AS (
    SELECT p.posting_id, p.report_date, p.district, p.amount, p.budget, p.section, p.chapter, p.paragraph, p.item,
           tm.rule_no, tm.term_no, tm.line_code, tm.coef
    FROM p JOIN terms tm
      ON tm.valid AND p.budget = tm.budget AND p.chapter = tm.chapter
     AND (tm.section IS NULL OR p.section = tm.section)
     AND (tm.paragraph IS NULL OR p.paragraph = tm.paragraph)
     AND (tm.item IS NULL OR p.item = tm.item)
     AND (tm.district IS NULL OR p.district = tm.district)
)
