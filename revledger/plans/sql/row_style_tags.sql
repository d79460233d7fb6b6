-- Display styles of every main-block row per date.
SELECT g.report_date, CAST(g.position AS INTEGER) AS position, coalesce(st.styles, '') AS styles
FROM grid g LEFT JOIN st ON st.position = g.position WHERE g.block = 'main'
