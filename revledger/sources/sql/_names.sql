-- Shared opening of the statement-file statements: name parts, dates and selection.
WITH f AS (
    SELECT s.file_id, s.path, s.file_name,
           length(s.file_name) >= 10 AND substr(s.file_name, 9, 1) = '.' AS ok,
           CASE WHEN regexp_matches(substr(s.file_name, 6, 1), '^[0-9A-Za-z]$')
                THEN instr('0123456789abcdefghijklmnopqrstuvwxyz', lower(substr(s.file_name, 6, 1))) - 1 END AS m,
           CASE WHEN regexp_matches(substr(s.file_name, 7, 1), '^[0-9A-Za-z]$')
                THEN instr('0123456789abcdefghijklmnopqrstuvwxyz', lower(substr(s.file_name, 7, 1))) - 1 END AS d,
           nullif(regexp_extract(s.path, 'year=([0-9]{4})', 1), '') AS y
    FROM statement_files s
),
g AS (
    SELECT *,
           TRY_CAST(y || '-' || lpad(CAST(m AS VARCHAR), 2, '0') || '-' || lpad(CAST(d AS VARCHAR), 2, '0') AS DATE) AS date_any,
           substr(file_name, 10) AS tail,
           regexp_extract(path, '^(.*/)', 1) AS folder
    FROM f
),
sel AS (
    SELECT g.*, t.treasury IS NOT NULL AS configured,
           substr(g.file_name, 5, 1) = '0' AND CASE WHEN coalesce(t.consolidated, false)
                THEN substr(g.file_name, 3, 1) = '0' OR (substr(g.file_name, 3, 1) = '1' AND substr(g.file_name, 4, 1) = '0')
                ELSE substr(g.file_name, 4, 1) = '1' END AS selected
    FROM g LEFT JOIN treasuries t ON t.treasury = g.tail
    WHERE g.ok
)
