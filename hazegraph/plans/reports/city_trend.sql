WITH daily AS (
    SELECT country, city, parameter, day, avg(value) AS mean FROM city_readings GROUP BY ALL
), slopes AS (
    SELECT country, city, parameter, (count(DISTINCT a.day) + 1)::INT AS n_days,
           min(a.day) AS first_day, max(b.day) AS last_day,
           median((b.mean - a.mean) / (b.day - a.day)) AS slope
    FROM daily a JOIN daily b USING (country, city, parameter)
    WHERE a.day < b.day
    GROUP BY ALL
)
SELECT * EXCLUDE (slope), if(abs(slope) <= 1e-9, 0, slope) AS slope_per_day
FROM slopes
WHERE n_days >= 7
