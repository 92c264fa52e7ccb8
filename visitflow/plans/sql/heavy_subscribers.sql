SELECT day_id, CAST(rank AS INTEGER) AS rank, msisdn, pings, pings / day_total AS share,
       msisdn IN (SELECT msisdn FROM skip_subscribers WHERE msisdn IS NOT NULL) AS denylisted
FROM (SELECT day_id, msisdn, pings, sum(pings) OVER (PARTITION BY day_id) AS day_total,
             row_number() OVER (PARTITION BY day_id ORDER BY pings DESC, msisdn ASC) AS rank
      FROM (SELECT day_id, msisdn, count(*) AS pings FROM pings WHERE msisdn IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 20
