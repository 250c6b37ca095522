-- Territory-years whose mean index is more than two standard deviations from the year's.
WITH pts AS (
  SELECT u.territory_id, p.year, avg(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE)) AS m
  FROM annual_panel p JOIN reporting_units u USING (unit_id)
  WHERE p.year BETWEEN 2017 AND 2023 AND ((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE) IS NOT NULL AND NOT isnan(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE))
  GROUP BY 1, 2),
yr AS (SELECT year, avg(m) AS mu, stddev_samp(m) AS sd, count(*) AS k FROM pts GROUP BY 1)
SELECT p.territory_id, p.year AS period, p.m AS mean_index, (p.m - y.mu) / y.sd AS z
FROM pts p JOIN yr y USING (year)
WHERE y.k >= 3 AND y.sd > 0 AND abs(p.m - y.mu) > 2 * y.sd
