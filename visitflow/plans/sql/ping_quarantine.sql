WITH reasons AS (
  SELECT p.*,
         CASE WHEN p.occur_time IS NULL OR NOT regexp_matches(p.occur_time, '^[0-9]{10}') THEN 'bad_time'
              WHEN p.county_code IS NULL OR NOT regexp_matches(p.county_code, '^[0-9]{6}$') THEN 'bad_county'
              WHEN p.cell_key IS NULL OR length(p.cell_key) < 5 THEN 'bad_cell'
              WHEN p.msisdn IN (SELECT msisdn FROM skip_subscribers WHERE msisdn IS NOT NULL) THEN 'denylisted'
              WHEN p.msisdn IS NULL THEN 'null_msisdn'
         END AS reason
  FROM pings p
)
SELECT msisdn, county_code, occur_time, cell_key, prov_code, day_id, hour_id, reason FROM reasons WHERE reason IS NOT NULL
