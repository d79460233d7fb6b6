-- Posting rows reaching no layout line, with the first reason that applies.
, hits AS (
    SELECT l.*, tr.district AS d,
           EXISTS (SELECT 1 FROM terms tm WHERE tm.valid AND l.budget = tm.budget AND l.chapter = tm.chapter
                   AND (tm.section IS NULL OR l.section = tm.section) AND (tm.paragraph IS NULL OR l.paragraph = tm.paragraph)
                   AND (tm.item IS NULL OR l.item = tm.item) AND (tm.district IS NULL OR tr.district = tm.district)) AS any_hit,
           EXISTS (SELECT 1 FROM terms tm WHERE tm.valid AND l.budget = tm.budget AND l.chapter = tm.chapter
                   AND (tm.section IS NULL OR l.section = tm.section) AND (tm.paragraph IS NULL OR l.paragraph = tm.paragraph)
                   AND (tm.item IS NULL OR l.item = tm.item) AND (tm.district IS NULL OR tr.district = tm.district)
                   AND tm.line_code IN (SELECT line_code FROM report_layout)) AS laid_out
    FROM ledger_postings l LEFT JOIN treasuries tr ON tr.treasury = l.treasury
)
SELECT posting_id, report_date, treasury, budget, section, chapter, paragraph, item, amount,
       CASE WHEN d IS NULL THEN 'unknown_treasury' WHEN NOT any_hit THEN 'no_rule' ELSE 'no_layout_line' END AS reason
FROM hits WHERE d IS NULL OR NOT any_hit OR NOT laid_out
