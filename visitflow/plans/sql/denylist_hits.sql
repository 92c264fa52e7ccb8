SELECT s.msisdn, s.added_on, coalesce(h.n, 0) AS pings,
       coalesce(h.n, 0) / (SELECT count(*) FROM pings) AS share
FROM skip_subscribers s LEFT JOIN (SELECT msisdn, count(*) AS n FROM pings GROUP BY 1) h ON s.msisdn = h.msisdn
