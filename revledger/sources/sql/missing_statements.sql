-- (date, treasury, budget 0/1) without a taken statement, for dates having any taken file.
, tk AS (
    SELECT date_any AS report_date, tail AS treasury, TRY_CAST(substr(file_name, 3, 1) AS INTEGER) AS budget
    FROM sel WHERE selected AND configured AND date_any IS NOT NULL
),
dts AS (SELECT DISTINCT report_date FROM tk)
SELECT d.report_date, t.treasury, b.budget, t.district
FROM dts d CROSS JOIN treasuries t CROSS JOIN (SELECT unnest([0, 1]) AS budget) b
WHERE NOT EXISTS (SELECT 1 FROM tk WHERE tk.report_date = d.report_date AND tk.treasury = t.treasury AND tk.budget = b.budget)
