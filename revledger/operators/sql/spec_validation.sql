-- Findings in the report specification: one row per (check, subject, detail).
, lo2 AS (SELECT *, row_number() OVER (PARTITION BY block ORDER BY line_no, line_code) - 1 AS idx FROM report_layout),
lastidx AS (SELECT coalesce(max(idx), -1) AS m FROM lo2 WHERE block = 'main'),
mainrows AS (
    SELECT count(*) AS n FROM (
        SELECT line_code FROM lo2 WHERE block = 'main'
        UNION ALL
        SELECT a.group_id FROM subtotal_anchors a JOIN subtotal_groups g ON g.group_id = a.group_id, lastidx
        WHERE a.after_index BETWEEN 0 AND lastidx.m
    )
),
members AS (SELECT group_id, unnest(lines) AS line_no FROM subtotal_groups),
findings AS (
    SELECT 'layout_code_repeated' AS "check", line_code AS subject, block AS detail FROM report_layout GROUP BY block, line_code HAVING count(*) > 1
    UNION ALL SELECT 'line_no_repeated', block, CAST(line_no AS VARCHAR) FROM report_layout GROUP BY block, line_no HAVING count(*) > 1
    UNION ALL SELECT 'anchor_unknown_group', group_id, CAST(after_index AS VARCHAR) FROM subtotal_anchors
              WHERE group_id NOT IN (SELECT group_id FROM subtotal_groups)
    UNION ALL SELECT 'anchor_out_of_range', group_id, CAST(after_index AS VARCHAR) FROM subtotal_anchors, lastidx
              WHERE after_index < 0 OR after_index > lastidx.m
    UNION ALL SELECT 'group_unanchored', group_id, '' FROM subtotal_groups WHERE group_id NOT IN (SELECT group_id FROM subtotal_anchors)
    UNION ALL SELECT 'member_repeated', group_id, CAST(line_no AS VARCHAR) FROM members GROUP BY group_id, line_no HAVING count(*) > 1
    UNION ALL SELECT 'member_missing', group_id, CAST(line_no AS VARCHAR) FROM members
              WHERE line_no NOT IN (SELECT line_no FROM report_layout WHERE block = 'main')
    UNION ALL SELECT 'rule_without_line', line_code, '' FROM rule_book WHERE line_code NOT IN (SELECT line_code FROM report_layout)
    UNION ALL SELECT 'line_without_rule', line_code, '' FROM report_layout
              WHERE block = 'main' AND line_code NOT IN (SELECT line_code FROM terms WHERE valid)
    UNION ALL SELECT 'style_out_of_range', style, CAST(o AS VARCHAR)
              FROM (SELECT style, unnest(offsets) AS o FROM row_styles), mainrows WHERE o + 2 > mainrows.n
    UNION ALL SELECT 'district_unreported', CAST(district AS VARCHAR), '' FROM (SELECT DISTINCT district FROM treasuries)
              WHERE district NOT IN (SELECT districts[1] FROM report_columns WHERE len(districts) = 1)
)
SELECT DISTINCT "check", subject, detail FROM findings
