WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, uuid
                               ORDER BY ts DESC, batch_seq DESC, rider DESC NULLS LAST,
                                        driver DESC NULLS LAST, fare DESC NULLS LAST) AS rn
  FROM trip_changes
)
SELECT city, count(*) AS trips, count(fare) AS fares, sum(fare) AS fare_sum, avg(fare) AS fare_avg
FROM ranked WHERE rn = 1 GROUP BY 1
