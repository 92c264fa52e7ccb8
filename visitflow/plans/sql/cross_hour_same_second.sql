WITH valid AS (
  SELECT p.msisdn, p.county_code, CAST(substr(p.occur_time, 1, 10) AS BIGINT) AS enter_time,
         p.cell_key, p.prov_code, p.day_id, p.hour_id
  FROM pings p
  WHERE p.msisdn IS NOT NULL
    AND regexp_matches(p.occur_time, '^[0-9]{10}')
    AND regexp_matches(p.county_code, '^[0-9]{6}$')
    AND length(p.cell_key) >= 5
    AND p.msisdn NOT IN (SELECT msisdn FROM skip_subscribers WHERE msisdn IS NOT NULL)
)
SELECT msisdn, enter_time, count(DISTINCT day_id || '/' || hour_id) AS n_partitions, count(*) AS n_rows
FROM valid GROUP BY 1, 2 HAVING count(DISTINCT day_id || '/' || hour_id) >= 2
