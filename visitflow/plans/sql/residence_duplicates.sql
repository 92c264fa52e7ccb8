WITH res AS (
  SELECT month_id, f[1] AS msisdn,
         CASE WHEN len(f) >= 3 THEN f[2] ELSE '0' END AS residence,
         CASE WHEN len(f) >= 3 THEN f[3] ELSE '0' END AS workplace
  FROM (SELECT month_id, string_split(regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ',') AS f FROM residence_lines)
)
SELECT month_id, msisdn, count(*) AS n_lines, count(DISTINCT residence || chr(1) || workplace) AS n_distinct
FROM res GROUP BY 1, 2 HAVING count(*) >= 2
