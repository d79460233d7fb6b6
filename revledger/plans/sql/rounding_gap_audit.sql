-- Report rows whose shown group column differs from the sum of its shown district cells.
, vals AS (
    SELECT report_date, block, position, 'd14' AS c, d14 AS v FROM grid
    UNION ALL SELECT report_date, block, position, 'd29', d29 FROM grid
    UNION ALL SELECT report_date, block, position, 'd36', d36 FROM grid
    UNION ALL SELECT report_date, block, position, 'd41', d41 FROM grid
    UNION ALL SELECT report_date, block, position, 'd52', d52 FROM grid
    UNION ALL SELECT report_date, block, position, 'west', d14 + d29 FROM grid
    UNION ALL SELECT report_date, block, position, 'total', d14 + d29 + d36 + d41 + d52 FROM grid
),
rounded AS (
    SELECT report_date, block, position, c,
           CAST(sign(v) * (q + CASE WHEN r > 50000000 OR (r = 50000000 AND q % 2 = 1) THEN 1 ELSE 0 END) AS BIGINT) AS s
    FROM (SELECT *, z // 100000000 AS q, z % 100000000 AS r FROM (SELECT *, CAST(abs(v) * 1000000 AS HUGEINT) AS z FROM vals))
),
wide AS (
    SELECT report_date, block, position,
           max(s) FILTER (WHERE c = 'd14') AS d14, max(s) FILTER (WHERE c = 'd29') AS d29, max(s) FILTER (WHERE c = 'd36') AS d36,
           max(s) FILTER (WHERE c = 'd41') AS d41, max(s) FILTER (WHERE c = 'd52') AS d52,
           max(s) FILTER (WHERE c = 'west') AS west, max(s) FILTER (WHERE c = 'total') AS total
    FROM rounded GROUP BY report_date, block, position
),
gaps AS (
    SELECT report_date, block, position, 'west' AS column_name, west AS shown, d14 + d29 AS parts_sum FROM wide
    UNION ALL
    SELECT report_date, block, position, 'total', total, d14 + d29 + d36 + d41 + d52 FROM wide
)
SELECT report_date, block, CAST(position AS INTEGER) AS position, column_name, CAST(shown AS BIGINT) AS shown,
       CAST(parts_sum AS BIGINT) AS parts_sum, CAST(shown - parts_sum AS BIGINT) AS gap
FROM gaps WHERE shown <> parts_sum
