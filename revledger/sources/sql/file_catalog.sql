-- Statement-name parts and report date of every landing file.
SELECT file_id, path, file_name, ok AS parses,
       CASE WHEN ok AND regexp_matches(substr(file_name, 3, 1), '^[0-9]$') THEN CAST(substr(file_name, 3, 1) AS INTEGER) END AS budget,
       CASE WHEN ok THEN substr(file_name, 4, 1) END AS scope,
       CASE WHEN ok THEN substr(file_name, 5, 1) END AS kind,
       CASE WHEN ok THEN substr(file_name, 6, 2) END AS date_code,
       CASE WHEN ok THEN substr(file_name, 8, 1) END AS seq,
       CASE WHEN ok THEN tail END AS treasury,
       CASE WHEN ok THEN date_any END AS report_date
FROM g
