-- Rows and money per date, district (null when unknown), budget and chapter.
SELECT l.report_date, tr.district, l.budget, l.chapter, count(*) AS postings,
       CAST(sum(CAST(l.amount AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS amount
FROM ledger_postings l LEFT JOIN treasuries tr ON tr.treasury = l.treasury
GROUP BY l.report_date, tr.district, l.budget, l.chapter
