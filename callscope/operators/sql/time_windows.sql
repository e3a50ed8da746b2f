WITH m AS (SELECT max(call_date) AS data_max FROM call_level),
a AS (SELECT data_max, CASE WHEN data_max < current_date - 1 THEN data_max ELSE current_date - 1 END AS as_of FROM m),
w AS (SELECT *, CAST(date_trunc('week', as_of) AS DATE) AS wtd_start FROM a)
SELECT data_max, as_of, wtd_start, CAST(date_trunc('month', as_of) AS DATE) AS mtd_start,
       CAST(date_trunc('year', as_of) AS DATE) AS ytd_start,
       CAST(wtd_start - INTERVAL 28 DAY AS DATE) AS p4wa_start,
       CAST(wtd_start - INTERVAL 1 DAY AS DATE) AS p4wa_end
FROM w
