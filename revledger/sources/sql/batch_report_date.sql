-- Per folder, the smallest selected and validly dated file name and its date.
SELECT folder, file_name, date_any AS report_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY folder ORDER BY file_name, file_id) AS rk
    FROM sel WHERE selected AND date_any IS NOT NULL
)
WHERE rk = 1
