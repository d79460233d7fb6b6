-- Every reason a landing file's name cannot yield a report input.
SELECT file_id, file_name, 'unparsed_name' AS reason FROM g WHERE NOT ok
UNION ALL SELECT file_id, file_name, 'bad_budget' FROM g WHERE ok AND substr(file_name, 3, 1) NOT IN ('0', '1')
UNION ALL SELECT file_id, file_name, 'bad_scope' FROM g WHERE ok AND substr(file_name, 4, 1) NOT IN ('0', '1')
UNION ALL SELECT file_id, file_name, 'bad_kind' FROM g WHERE ok AND NOT regexp_matches(substr(file_name, 5, 1), '^[0-9]$')
UNION ALL SELECT file_id, file_name, 'invalid_date' FROM g WHERE ok AND date_any IS NULL
