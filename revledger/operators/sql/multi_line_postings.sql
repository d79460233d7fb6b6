-- Distinct postings whose matches cover two or more line codes.
SELECT posting_id, min(report_date) AS report_date, min(amount) AS amount,
       CAST(count(DISTINCT line_code) AS INTEGER) AS line_count, list_sort(list(DISTINCT line_code)) AS line_codes
FROM m GROUP BY posting_id HAVING count(DISTINCT line_code) >= 2
