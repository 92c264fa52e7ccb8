SELECT day_id, hour_id, prov_code, count(*) AS pings, count(DISTINCT msisdn) AS subscribers
FROM pings GROUP BY 1, 2, 3
