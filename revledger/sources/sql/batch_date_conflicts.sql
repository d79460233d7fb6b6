-- Folders whose validly dated statement files carry two or more dates, files per date.
SELECT folder, date_any AS report_date,
       TRY_CAST(regexp_extract(folder, 'year=([0-9]{4})', 1) || '-' || substr(regexp_extract(folder, 'day=([0-9]{4})', 1), 1, 2)
                || '-' || substr(regexp_extract(folder, 'day=([0-9]{4})', 1), 3, 2) AS DATE) AS folder_date,
       count(*) AS files
FROM g
WHERE ok AND date_any IS NOT NULL
  AND folder IN (SELECT folder FROM g WHERE ok AND date_any IS NOT NULL GROUP BY folder HAVING count(DISTINCT date_any) >= 2)
GROUP BY folder, date_any
