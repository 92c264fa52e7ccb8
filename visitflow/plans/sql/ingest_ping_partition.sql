SELECT msisdn, county_code, occur_time, cell_key, prov_code, day_id, hour_id FROM pings
