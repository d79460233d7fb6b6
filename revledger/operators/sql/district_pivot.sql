-- Line totals with one column per reported district (d14, d29, d36, d41, d52).
, lt AS (
    SELECT report_date, line_code, district,
           CAST(coalesce(sum(CAST(amount AS DECIMAL(38,0)) * coef), 0) AS DECIMAL(38,6)) AS amount
    FROM m GROUP BY report_date, line_code, district
)
SELECT report_date, line_code,
       CAST(sum(amount) FILTER (WHERE district = 14) AS DECIMAL(38,6)) AS d14,
       CAST(sum(amount) FILTER (WHERE district = 29) AS DECIMAL(38,6)) AS d29,
       CAST(sum(amount) FILTER (WHERE district = 36) AS DECIMAL(38,6)) AS d36,
       CAST(sum(amount) FILTER (WHERE district = 41) AS DECIMAL(38,6)) AS d41,
       CAST(sum(amount) FILTER (WHERE district = 52) AS DECIMAL(38,6)) AS d52
FROM lt WHERE district IN (SELECT districts[1] FROM report_columns WHERE len(districts) = 1)
GROUP BY report_date, line_code
