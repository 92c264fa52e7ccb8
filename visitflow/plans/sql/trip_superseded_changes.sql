WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, uuid
                               ORDER BY ts DESC, batch_seq DESC, rider DESC NULLS LAST,
                                        driver DESC NULLS LAST, fare DESC NULLS LAST) AS rn
  FROM trip_changes
)
SELECT r.ts, r.uuid, r.rider, r.driver, r.fare, r.city, r.batch_seq,
       CASE WHEN r.ts < w.ts THEN 'older_version' WHEN r.batch_seq < w.batch_seq THEN 'earlier_batch'
            ELSE 'tie' END AS reason
FROM ranked r JOIN ranked w
  ON w.rn = 1 AND w.uuid = r.uuid AND w.city IS NOT DISTINCT FROM r.city
WHERE r.rn > 1
