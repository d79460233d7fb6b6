-- Posted, matched and unallocated money per date and district.
SELECT report_date, district, count(*) AS postings,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,0))), 0) AS DECIMAL(38,0)) AS posted,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,0))) FILTER (WHERE hit), 0) AS DECIMAL(38,0)) AS matched,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,0))), 0) - coalesce(sum(CAST(amount AS DECIMAL(38,0))) FILTER (WHERE hit), 0) AS DECIMAL(38,0)) AS unmatched
FROM (
    SELECT p.report_date, p.district, p.amount,
           EXISTS (SELECT 1 FROM terms tm WHERE tm.valid AND p.budget = tm.budget AND p.chapter = tm.chapter
                   AND (tm.section IS NULL OR p.section = tm.section)
                   AND (tm.paragraph IS NULL OR p.paragraph = tm.paragraph)
                   AND (tm.item IS NULL OR p.item = tm.item)
                   AND (tm.district IS NULL OR p.district = tm.district)) AS hit
    FROM p
)
GROUP BY report_date, district
