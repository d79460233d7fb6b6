-- Main lines and anchored subtotals per date with their sort keys and exact cells.
SELECT report_date, CAST(si AS INTEGER) AS sort_index, CAST(ss AS INTEGER) AS sort_sub, row_kind, row_id, d14, d29, d36, d41, d52
FROM grid WHERE block = 'main'
