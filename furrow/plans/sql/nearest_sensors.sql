WITH sensors AS (
    SELECT *
    FROM placed_listings
    WHERE sensor_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY latitude, longitude, sensor_type) = 1
), measured AS (
    SELECT a.sensor_id, b.sensor_id AS neighbour_id,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM sensors AS a JOIN sensors AS b ON a.sensor_type = b.sensor_type AND a.sensor_id <> b.sensor_id
)
SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY distance_m, neighbour_id)::INT AS neighbour_rank,
       neighbour_id, distance_m
FROM measured
WHERE distance_m <= 2000
QUALIFY neighbour_rank <= 3
