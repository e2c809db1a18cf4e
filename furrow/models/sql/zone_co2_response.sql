-- Cramer's rule on the covariances of temperature (t), sine (s), cosine (c) and CO2 (y).
WITH gas AS (
    SELECT zone_code, date_trunc('hour', event_time) AS hour_start, avg(co2) AS y
    FROM stored_co2 WHERE plausible GROUP BY ALL
), air AS (
    SELECT zone_code, date_trunc('hour', event_time) AS hour_start, avg(temperature) AS t
    FROM stored_air WHERE plausible GROUP BY ALL
), paired AS (
    SELECT *, sin(2 * pi() * hour(hour_start) / 24) AS s, cos(2 * pi() * hour(hour_start) / 24) AS c
    FROM gas JOIN air USING (zone_code, hour_start)
), moments AS (
    SELECT zone_code, avg(y) AS my, avg(t) AS mt, avg(s) AS ms, avg(c) AS mc,
           var_pop(t) AS tt, var_pop(s) AS ss, var_pop(c) AS cc,
           covar_pop(t, s) AS ts, covar_pop(t, c) AS tc, covar_pop(s, c) AS sc,
           covar_pop(t, y) AS ty, covar_pop(s, y) AS sy, covar_pop(c, y) AS cy
    FROM paired
    GROUP BY ALL
    HAVING count(*) >= 48
), fits AS (
    SELECT zone_code,
           tt * (ss * cc - sc * sc) - ts * (ts * cc - sc * tc) + tc * (ts * sc - ss * tc) AS determinant,
           CASE WHEN determinant > 1e-12 THEN determinant END AS divisor,
           (ty * (ss * cc - sc * sc) - ts * (sy * cc - sc * cy) + tc * (sy * sc - ss * cy)) / divisor AS per_degree,
           (tt * (sy * cc - sc * cy) - ty * (ts * cc - sc * tc) + tc * (ts * cy - sy * tc)) / divisor AS sin_term,
           (tt * (ss * cy - sy * sc) - ts * (ts * cy - sy * tc) + ty * (ts * sc - ss * tc)) / divisor AS cos_term,
           my - per_degree * mt - sin_term * ms - cos_term * mc AS intercept
    FROM moments
)
SELECT zone_code, count(*) AS hours, intercept, per_degree, sin_term, cos_term,
       sqrt(avg(pow(y - intercept - per_degree * t - sin_term * s - cos_term * c, 2))) AS rmse
FROM paired JOIN fits USING (zone_code)
GROUP BY ALL
