SELECT m.day_id, m.policy, m.month_id, m.month_id IN (SELECT month_id FROM residence_lines) AS available
FROM (SELECT day_id, policy,
       CASE policy WHEN 'fixed' THEN '202601'
                   WHEN 'lag_45_days' THEN strftime(strptime(day_id, '%Y%m%d') - INTERVAL 45 DAY, '%Y%m')
                   ELSE strftime(date_trunc('month', strptime(day_id, '%Y%m%d')) - INTERVAL 1 MONTH, '%Y%m') END AS month_id
FROM (SELECT DISTINCT day_id FROM pings) d,
     (SELECT unnest(['fixed', 'lag_45_days', 'previous_month']) AS policy) p) m
