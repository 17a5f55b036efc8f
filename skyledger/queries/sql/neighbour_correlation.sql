WITH dates AS {{daily_rows}},
changes AS (
    SELECT today.city, today.date, floor(lat) AS south, floor(lon) AS west,
           round((today.rounded_temp - previous.rounded_temp) * 10) AS change
    FROM dates AS today
    JOIN dates AS previous ON previous.city = today.city AND previous.date = today.date - 1
    JOIN stations ON stations.city = today.city
), pairs AS (
    SELECT own.city, own.change, avg(peer.change) AS peer_change
    FROM changes AS own
    JOIN changes AS peer USING (date, south, west)
    WHERE own.city <> peer.city
    GROUP BY own.city, date, own.change
)
SELECT city, count(*)::INT AS day_count,
       CASE WHEN count(DISTINCT change) > 1 AND count(DISTINCT peer_change) > 1
            THEN corr(change, peer_change) END AS correlation
FROM pairs
GROUP BY city
HAVING day_count >= 30
