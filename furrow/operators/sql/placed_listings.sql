SELECT *
FROM registry_listings
WHERE sensor_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
