-- Postings of configured treasuries with their district.
SELECT l.posting_id, l.report_date, l.treasury, tr.district FROM ledger_postings l JOIN treasuries tr ON tr.treasury = l.treasury
