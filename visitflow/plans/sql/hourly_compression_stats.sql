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
),
hourly_in AS (
  SELECT *, lag(enter_time) OVER w AS pt, lag(area_id) OVER w AS pa, row_number() OVER w AS rn
  FROM tagged
  WINDOW w AS (PARTITION BY msisdn, day_id, hour_id
               ORDER BY enter_time NULLS FIRST, county_code NULLS FIRST, area_id NULLS FIRST, prov_code NULLS FIRST)
),
hourly AS (
  SELECT msisdn, enter_time, area_id, county_code, prov_code, day_id, 'area' AS area_type, hour_id
  FROM hourly_in WHERE rn = 1 OR (enter_time <> pt AND area_id <> pa)
)
SELECT p.day_id, p.hour_id, p.pings, coalesce(t.valid, 0) AS valid, coalesce(t.outside, 0) AS outside,
       coalesce(h.change_points, 0) AS change_points, coalesce(h.subscribers, 0) AS subscribers
FROM (SELECT day_id, hour_id, count(*) AS pings FROM pings GROUP BY 1, 2) p
LEFT JOIN (SELECT day_id, hour_id, count(*) AS valid, count(*) FILTER (WHERE area_id = '0') AS outside
           FROM tagged GROUP BY 1, 2) t ON p.day_id = t.day_id AND p.hour_id = t.hour_id
LEFT JOIN (SELECT day_id, hour_id, count(*) AS change_points, count(DISTINCT msisdn) AS subscribers
           FROM hourly GROUP BY 1, 2) h ON p.day_id = h.day_id AND p.hour_id = h.hour_id
