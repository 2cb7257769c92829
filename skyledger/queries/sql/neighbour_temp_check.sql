-- uses: daily_extremes, places, distances
WITH nearest AS (
    SELECT p.city, q.city AS neighbour
    FROM distances JOIN places p ON p.location_id = a JOIN places q ON q.location_id = b
    WHERE a <> b AND metres <= 100000
    QUALIFY row_number() OVER (PARTITION BY a ORDER BY metres, b) <= 5
)
SELECT own.city, own.date, own.mean AS avg_temp_c, count(*)::INT AS neighbours,
       median(other.mean) AS neighbour_median_c
FROM daily_extremes own
JOIN nearest ON nearest.city = own.city
JOIN daily_extremes other ON other.city = nearest.neighbour AND other.date = own.date
GROUP BY own.city, own.date, own.mean
HAVING count(*) >= 3
