WITH b AS (
  SELECT city, uuid, batch_seq,
         max(max(ts)) OVER (PARTITION BY city, uuid ORDER BY batch_seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM trip_changes GROUP BY 1, 2, 3
)
SELECT t.city, t.uuid, count(*) AS n_changes, count(DISTINCT t.ts) AS n_versions,
       count(DISTINCT t.batch_seq) AS n_batches, min(t.ts) AS first_ts, max(t.ts) AS last_ts,
       count(*) FILTER (WHERE t.ts < b.prior_max) AS late_changes
FROM trip_changes t JOIN b
  ON t.uuid = b.uuid AND t.city IS NOT DISTINCT FROM b.city AND t.batch_seq = b.batch_seq
GROUP BY 1, 2
