-- Report date decoded from base-36 month and day and the folder year.
SELECT file_id, substr(file_name, 6, 2) AS date_code, date_any AS report_date FROM g WHERE length(file_name) >= 7
