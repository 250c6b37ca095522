-- Reporting units missing panel years in 2017-2023, with the missing years.
WITH covered AS (
  SELECT DISTINCT unit_id, year FROM annual_panel WHERE year BETWEEN 2017 AND 2023),
grid AS (
  SELECT u.unit_id, u.territory_id, y.year
  FROM reporting_units u CROSS JOIN range(2017, 2024) y(year))
SELECT g.unit_id, g.territory_id,
       (7 - count(*) FILTER (WHERE c.unit_id IS NULL))::INTEGER AS n_years,
       list(g.year::INTEGER ORDER BY g.year) FILTER (WHERE c.unit_id IS NULL) AS missing_years
FROM grid g LEFT JOIN covered c ON c.unit_id = g.unit_id AND c.year = g.year
GROUP BY g.unit_id, g.territory_id
HAVING count(*) FILTER (WHERE c.unit_id IS NULL) > 0
