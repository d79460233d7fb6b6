-- Files delivered two or more times with equal name and identical bytes.
SELECT arg_min(file_id, (modified, file_id)) AS first_file_id, file_name, count(*) AS copies, list_sort(list(file_id)) AS file_ids
FROM statement_files GROUP BY file_name, content HAVING count(*) >= 2
