-- Shown main-line amounts as text grouped by three with a space.
, cells AS (
    SELECT report_date, line_code, column_name, CAST(kopecks AS DECIMAL(38,6)) AS kopecks FROM (
        SELECT report_date, line_code, 'd14' AS column_name, d14 AS kopecks FROM codes
        UNION ALL SELECT report_date, line_code, 'd29', d29 FROM codes
        UNION ALL SELECT report_date, line_code, 'west', d14 + d29 FROM codes
        UNION ALL SELECT report_date, line_code, 'd36', d36 FROM codes
        UNION ALL SELECT report_date, line_code, 'd41', d41 FROM codes
        UNION ALL SELECT report_date, line_code, 'd52', d52 FROM codes
        UNION ALL SELECT report_date, line_code, 'total', d14 + d29 + d36 + d41 + d52 FROM codes
    )
),
digits AS (
    SELECT report_date, line_code, column_name,
           CAST(sign(kopecks) * (q + CASE WHEN r > 50000000 OR (r = 50000000 AND q % 2 = 1) THEN 1 ELSE 0 END) AS BIGINT) AS shown
    FROM (SELECT *, z // 100000000 AS q, z % 100000000 AS r FROM (SELECT *, CAST(abs(kopecks) * 1000000 AS HUGEINT) AS z FROM cells))
)
SELECT report_date, line_code, column_name, shown, replace(format('{:,}', shown), ',', ' ') AS text FROM digits
