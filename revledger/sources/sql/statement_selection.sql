-- Whether each parsable statement file is selected for the report.
SELECT file_id, file_name, tail AS treasury, selected FROM sel
