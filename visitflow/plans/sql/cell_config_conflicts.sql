WITH conf AS (
  SELECT seq, line, regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS text,
         string_split(regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ',') AS f
  FROM cell_area_lines
),
entries AS (
  SELECT substr(f[3], 1, 2) AS prov_prefix, f[4] AS cell_key, f[1] AS area_id, seq
  FROM conf WHERE len(f) >= 4
)
SELECT prov_prefix, cell_key, count(*) AS n_lines, count(DISTINCT area_id) AS n_areas,
       arg_max(area_id, seq) AS area_id
FROM entries GROUP BY 1, 2 HAVING count(DISTINCT area_id) >= 2
