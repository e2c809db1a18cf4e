WITH RECURSIVE sensors AS (
    SELECT * FROM placed_listings QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY latitude, longitude) = 1
), links AS MATERIALIZED (
    SELECT a.sensor_id AS one, b.sensor_id AS other
    FROM sensors AS a JOIN sensors AS b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 150
), reachable AS (
    SELECT sensor_id, sensor_id AS member FROM sensors
    UNION
    SELECT sensor_id, other FROM reachable JOIN links ON one = member
)
SELECT sensor_id, min(member) AS site_id, count(*) AS site_sensors FROM reachable GROUP BY ALL
