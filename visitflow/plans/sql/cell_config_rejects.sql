WITH conf AS (
  SELECT seq, line, regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS text,
         string_split(regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ',') AS f
  FROM cell_area_lines
)
SELECT seq, line, CASE WHEN length(text) < 4 THEN 'short' ELSE 'fields' END AS reason
FROM conf WHERE len(f) < 4
