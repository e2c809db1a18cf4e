SELECT topic, sensor_id,
       count(*) AS messages,
       count(*) FILTER (outcome = 'ok') AS accepted,
       count(*) FILTER (outcome = 'bad_arity') AS bad_arity,
       count(*) FILTER (outcome = 'bad_number') AS bad_number,
       count(*) FILTER (outcome = 'bad_timestamp') AS bad_timestamp,
       accepted - count(DISTINCT payload) FILTER (outcome = 'ok') AS resends,
       count(*) FILTER (
           temperature NOT BETWEEN -40 AND 60 OR humidity NOT BETWEEN 0 AND 100
           OR co2 NOT BETWEEN 0 AND 10000 OR soil_moisture NOT BETWEEN 0 AND 100
       ) AS out_of_range
FROM checked_messages
GROUP BY topic, sensor_id
