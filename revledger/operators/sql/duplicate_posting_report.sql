-- Postings delivered more than once and the money counted again.
SELECT posting_id, count(*) AS copies, min(report_date) AS report_date, min(treasury) AS treasury, min(amount) AS amount,
       CAST(CAST(min(amount) AS DECIMAL(38,0)) * (count(*) - 1) AS DECIMAL(38,0)) AS extra_amount
FROM ledger_postings GROUP BY posting_id HAVING count(*) >= 2
