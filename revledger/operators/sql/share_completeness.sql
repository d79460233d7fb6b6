-- Coefficient shares per identical filter over valid terms of main-block lines.
SELECT budget, section, chapter, paragraph, item, district, CAST(sum(coef) AS DECIMAL(18,6)) AS coef_sum,
       CAST(count(DISTINCT line_code) AS INTEGER) AS line_count, list_sort(list(DISTINCT line_code)) AS line_codes
FROM terms WHERE valid AND line_code IN (SELECT line_code FROM report_layout WHERE block = 'main')
GROUP BY budget, section, chapter, paragraph, item, district
