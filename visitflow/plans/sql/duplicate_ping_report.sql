SELECT day_id, hour_id, count(*) AS groups, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM (SELECT day_id, hour_id, count(*) AS n FROM pings
      GROUP BY msisdn, county_code, occur_time, cell_key, prov_code, day_id, hour_id HAVING count(*) >= 2)
GROUP BY 1, 2
