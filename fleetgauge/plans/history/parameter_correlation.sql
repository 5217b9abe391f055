-- uses: peaks
SELECT a.sensor_id, a.parameter AS parameter_a, b.parameter AS parameter_b, count(*) AS shared_days,
       CASE WHEN min(a.peak) < max(a.peak) AND min(b.peak) < max(b.peak) THEN corr(a.peak, b.peak) END
           AS correlation
FROM peaks a
JOIN peaks b ON a.sensor_id = b.sensor_id AND a.ts_date = b.ts_date AND a.parameter < b.parameter
GROUP BY a.sensor_id, a.parameter, b.parameter
HAVING count(*) >= 3
