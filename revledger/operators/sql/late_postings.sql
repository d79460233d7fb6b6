-- Report dates with rows loaded more than one day after the date.
SELECT report_date, count(*) AS late_rows, CAST(sum(CAST(amount AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS late_amount,
       max(loaded_at) AS last_loaded_at
FROM ledger_postings WHERE CAST(loaded_at AS DATE) - report_date > 1 GROUP BY report_date
