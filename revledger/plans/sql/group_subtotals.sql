-- Every subtotal group on every date: sums of the main lines it lists, each number once.
, gm AS (
    SELECT glines.group_id, lo.line_code FROM glines JOIN lo ON lo.block = 'main' AND lo.line_no = glines.line_no
),
gs AS (
    SELECT lt.report_date, gm.group_id,
           sum(lt.amount) FILTER (WHERE lt.district = 14) AS k14, sum(lt.amount) FILTER (WHERE lt.district = 29) AS k29,
           sum(lt.amount) FILTER (WHERE lt.district = 36) AS k36, sum(lt.amount) FILTER (WHERE lt.district = 41) AS k41,
           sum(lt.amount) FILTER (WHERE lt.district = 52) AS k52
    FROM gm JOIN lt ON lt.line_code = gm.line_code GROUP BY lt.report_date, gm.group_id
)
SELECT d.report_date, g.group_id, g.label,
       CAST(coalesce(s.k14, 0) AS DECIMAL(38,6)) AS d14, CAST(coalesce(s.k29, 0) AS DECIMAL(38,6)) AS d29,
       CAST(coalesce(s.k36, 0) AS DECIMAL(38,6)) AS d36, CAST(coalesce(s.k41, 0) AS DECIMAL(38,6)) AS d41,
       CAST(coalesce(s.k52, 0) AS DECIMAL(38,6)) AS d52
FROM dates d CROSS JOIN subtotal_groups g
LEFT JOIN gs s ON s.report_date = d.report_date AND s.group_id = g.group_id
