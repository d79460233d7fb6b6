-- The district revenue report, stated in plain SQL over the input tables.
-- Cells are exact decimals; shown values round half to even on the exact value.
WITH terms AS (
    SELECT rule_no, line_code, term_no,
           t.budget AS budget, CAST(t.section AS VARCHAR) AS section, t.chapter AS chapter,
           t.paragraph AS paragraph, t.item AS item, t.district AS district,
           CAST(coalesce(t.coef, 1) AS DECIMAL(9,6)) AS coef
    FROM (SELECT rule_no, line_code, unnest(terms) AS t, generate_subscripts(terms, 1) AS term_no FROM rule_book)
    WHERE t.budget IS NOT NULL AND t.chapter IS NOT NULL
),
p AS (
    SELECT l.*, tr.district FROM ledger_postings l JOIN treasuries tr ON tr.treasury = l.treasury
),
lt AS (
    SELECT p.report_date, tm.line_code, p.district,
           sum(CAST(p.amount AS DECIMAL(38,0)) * tm.coef) AS amount
    FROM p JOIN terms tm
      ON p.budget = tm.budget AND p.chapter = tm.chapter
     AND (tm.section IS NULL OR p.section = tm.section)
     AND (tm.paragraph IS NULL OR p.paragraph = tm.paragraph)
     AND (tm.item IS NULL OR p.item = tm.item)
     AND (tm.district IS NULL OR p.district = tm.district)
    GROUP BY ALL
),
dates AS (SELECT DISTINCT report_date FROM ledger_postings),
lo AS (
    SELECT *, row_number() OVER (PARTITION BY block ORDER BY line_no, line_code) - 1 AS idx FROM report_layout
),
lastidx AS (SELECT max(idx) AS m FROM lo WHERE block = 'main'),
subs AS (
    SELECT a.group_id, g.label, a.after_index, a.anchor_no
    FROM subtotal_anchors a JOIN subtotal_groups g ON g.group_id = a.group_id, lastidx
    WHERE a.after_index BETWEEN 0 AND lastidx.m
),
mainrows AS (
    SELECT idx AS si, 0 AS kind, 0 AS ss, 'line' AS row_kind, line_code AS row_id, label FROM lo WHERE block = 'main'
    UNION ALL
    SELECT after_index, 1, anchor_no, 'subtotal', group_id, label FROM subs
),
allrows AS (
    SELECT 'main' AS block, row_number() OVER (ORDER BY si, kind, ss, row_id) AS position, row_kind, row_id, label
    FROM mainrows
    UNION ALL
    SELECT 'footer', idx + 1, 'line', line_code, label FROM lo WHERE block = 'footer'
),
glines AS (
    SELECT DISTINCT group_id, line_no FROM (SELECT group_id, unnest(lines) AS line_no FROM subtotal_groups)
),
members AS (
    SELECT block, position, row_id AS line_code FROM allrows WHERE row_kind = 'line'
    UNION ALL
    SELECT r.block, r.position, lo.line_code
    FROM allrows r
    JOIN glines ON glines.group_id = r.row_id
    JOIN lo ON lo.block = 'main' AND lo.line_no = glines.line_no
    WHERE r.row_kind = 'subtotal'
),
cell AS (
    SELECT lt.report_date, m.block, m.position, lt.district, sum(lt.amount) AS amount
    FROM members m JOIN lt ON lt.line_code = m.line_code
    GROUP BY ALL
),
cols AS (SELECT column_name, unnest(districts) AS district FROM report_columns),
colv AS (
    SELECT c.report_date, c.block, c.position, cols.column_name, sum(c.amount) AS v
    FROM cell c JOIN cols ON cols.district = c.district
    GROUP BY ALL
),
shown AS (
    SELECT *,
           CAST(sign(v) * (q + CASE WHEN r > 50000000 OR (r = 50000000 AND q % 2 = 1) THEN 1 ELSE 0 END) AS BIGINT) AS s
    FROM (
        SELECT *, z // 100000000 AS q, z % 100000000 AS r
        FROM (SELECT *, CAST(abs(v) * 1000000 AS HUGEINT) AS z FROM colv)
    )
),
st AS (
    SELECT position, string_agg(style, ' ' ORDER BY style_no) AS styles
    FROM (SELECT DISTINCT style, style_no, o + 2 AS position FROM (SELECT style, style_no, unnest(offsets) AS o FROM row_styles))
    GROUP BY position
)
SELECT d.report_date, r.block, CAST(r.position AS INTEGER) AS position, r.row_kind, r.row_id, r.label,
       coalesce(max(s) FILTER (WHERE column_name = 'd14'), 0) AS d14,
       coalesce(max(s) FILTER (WHERE column_name = 'd29'), 0) AS d29,
       coalesce(max(s) FILTER (WHERE column_name = 'west'), 0) AS west,
       coalesce(max(s) FILTER (WHERE column_name = 'd36'), 0) AS d36,
       coalesce(max(s) FILTER (WHERE column_name = 'd41'), 0) AS d41,
       coalesce(max(s) FILTER (WHERE column_name = 'd52'), 0) AS d52,
       coalesce(max(s) FILTER (WHERE column_name = 'total'), 0) AS total,
       CASE WHEN r.block = 'main' THEN coalesce(any_value(st.styles), '') ELSE '' END AS styles
FROM dates d
CROSS JOIN allrows r
LEFT JOIN shown ON shown.report_date = d.report_date AND shown.block = r.block AND shown.position = r.position
LEFT JOIN st ON st.position = r.position
GROUP BY d.report_date, r.block, r.position, r.row_kind, r.row_id, r.label
