WITH conf AS (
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
)
SELECT area_id, count(*) AS cells, count(DISTINCT prov_prefix) AS prefixes FROM lookup GROUP BY 1
