WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, uuid
                               ORDER BY ts DESC, batch_seq DESC, rider DESC NULLS LAST,
                                        driver DESC NULLS LAST, fare DESC NULLS LAST) AS rn
  FROM trip_changes
)
SELECT ts, uuid, fare, rider, driver, city FROM ranked WHERE rn = 1 AND fare > 20.0
