-- Date labels and output names of every report date, issued today.
SELECT DISTINCT report_date,
       strftime(report_date, '%d.%m.%Y') AS bank_date,
       strftime(current_date, '%d.%m.%Y') AS as_of_label,
       strftime(report_date, '%Y%m%d') AS compact,
       strftime(report_date, '%Y') || '/bank' || strftime(report_date, '%m%d') || '.html' AS html_name,
       strftime(report_date, '%Y') || '/bank' || strftime(report_date, '%m%d') || '.xml' AS xml_name,
       'bank' || strftime(report_date, '%Y%m%d') AS snapshot_name
FROM ledger_postings
