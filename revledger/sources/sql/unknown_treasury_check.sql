-- Selected statement files of unconfigured treasuries.
SELECT file_id, file_name, tail AS treasury FROM sel WHERE selected AND NOT configured
