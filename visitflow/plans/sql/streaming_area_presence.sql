WITH valid AS (
  SELECT p.msisdn, p.county_code, CAST(substr(p.occur_time, 1, 10) AS BIGINT) AS enter_time,
         p.cell_key, p.prov_code, p.day_id, p.hour_id
  FROM pings p
  WHERE p.msisdn IS NOT NULL
    AND regexp_matches(p.occur_time, '^[0-9]{10}')
    AND regexp_matches(p.county_code, '^[0-9]{6}$')
    AND length(p.cell_key) >= 5
    AND p.msisdn NOT IN (SELECT msisdn FROM skip_subscribers WHERE msisdn IS NOT NULL)
),
conf AS (
  SELECT seq, line, regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS text,
         string_split(regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ',') AS f
  FROM cell_area_lines
),
entries AS (
  SELECT substr(f[3], 1, 2) AS prov_prefix, f[4] AS cell_key, f[1] AS area_id, seq
  FROM conf WHERE len(f) >= 4
),
lookup AS (
  SELECT prov_prefix, cell_key, arg_max(area_id, seq) AS area_id, max(seq) AS seq
  FROM entries GROUP BY 1, 2
),
tagged AS (
  SELECT v.msisdn, v.enter_time, v.county_code, v.cell_key, v.prov_code,
         CASE WHEN l.area_id IS NULL OR l.area_id = 'None' THEN '0' ELSE l.area_id END AS area_id,
         v.day_id, v.hour_id
  FROM valid v LEFT JOIN lookup l
    ON substr(v.prov_code, 1, 2) = l.prov_prefix AND v.cell_key = l.cell_key
)
SELECT area_id, count(*) AS present
FROM (SELECT msisdn, arg_max(area_id, (enter_time, day_id, hour_id, area_id)) AS area_id
      FROM tagged GROUP BY 1)
GROUP BY 1
