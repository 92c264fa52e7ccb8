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
),
daily_in AS (
  SELECT *, lag(enter_time) OVER w AS pt, lag(area_id) OVER w AS pa, row_number() OVER w AS rn
  FROM hourly
  WINDOW w AS (PARTITION BY msisdn, day_id
               ORDER BY enter_time NULLS FIRST, hour_id NULLS FIRST, county_code NULLS FIRST,
                        area_id NULLS FIRST, prov_code NULLS FIRST)
),
daily_kept AS (
  SELECT msisdn, enter_time, area_id, county_code, prov_code, day_id, hour_id
  FROM daily_in WHERE rn = 1 OR (enter_time <> pt AND area_id <> pa)
),
daily_nb AS (
  SELECT *, lag(area_id) OVER w AS prev_a, lead(area_id) OVER w AS next_a, lead(enter_time) OVER w AS next_t
  FROM daily_kept
  WINDOW w AS (PARTITION BY msisdn, day_id ORDER BY enter_time)
),
daily_runs AS (
  SELECT *,
         max(CASE WHEN prev_a IS NULL OR prev_a <> area_id THEN enter_time END)
           OVER (PARTITION BY msisdn, day_id ORDER BY enter_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS run_start
  FROM daily_nb
),
intervals AS (
  SELECT msisdn, day_id, run_start AS enter_time,
         CASE WHEN next_a IS NOT NULL AND next_a <> area_id THEN next_t ELSE run_start END AS leave_time,
         (CASE WHEN next_a IS NOT NULL AND next_a <> area_id THEN next_t ELSE run_start END) - run_start AS stay_seconds,
         county_code,
         CASE WHEN prev_a = area_id AND next_a = area_id THEN '0' ELSE area_id END AS area_id,
         CAST(CASE WHEN next_a IS NOT NULL AND next_a <> area_id THEN 1 ELSE 2 END AS INTEGER) AS trip_flag,
         prov_code
  FROM daily_runs
  WHERE area_id <> '0'
    AND ((next_a IS NOT NULL AND next_a <> area_id) OR (prev_a IS NOT NULL AND prev_a = area_id))
),
closed AS (SELECT * FROM intervals WHERE trip_flag = 1),
daily_stats AS (
  SELECT day_id, area_id, count(*) AS visits, count(DISTINCT msisdn) AS visitors,
         CAST(sum(stay_seconds) AS BIGINT) AS stay_total, max(stay_seconds) AS stay_max
  FROM closed GROUP BY 1, 2
)
SELECT * FROM daily_stats
