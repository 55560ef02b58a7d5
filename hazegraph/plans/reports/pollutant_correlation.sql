SELECT country, city, a.parameter AS parameter_a, b.parameter AS parameter_b, count(*) AS n_pairs,
       CASE WHEN count(DISTINCT a.value) = 1 OR count(DISTINCT b.value) = 1 THEN NULL
            WHEN abs(corr(a.value, b.value)) <= 1e-9 THEN 0
            ELSE corr(a.value, b.value) END AS correlation
FROM city_readings a JOIN city_readings b USING (country, city, location, measured_at)
WHERE a.parameter < b.parameter
GROUP BY ALL
HAVING count(*) >= 24
