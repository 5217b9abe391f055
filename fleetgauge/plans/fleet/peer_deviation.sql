-- uses: site_peaks
SELECT *, count(*) OVER others AS peers, avg(peak) OVER others AS peer_mean, peak - peer_mean AS deviation
FROM site_peaks
WINDOW others AS (PARTITION BY location, ts_date, parameter
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
