SELECT DISTINCT day_id, 'area' AS area_type, hour_id FROM pings
