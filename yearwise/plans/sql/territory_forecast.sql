-- Per territory with three or more years: the trend line's 2024 value and residual spread.
WITH pts AS (
  SELECT u.territory_id, p.year - 2017 AS x, avg(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE)) AS m
  FROM annual_panel p JOIN reporting_units u USING (unit_id)
  WHERE p.year BETWEEN 2017 AND 2023 AND ((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE) IS NOT NULL AND NOT isnan(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE))
  GROUP BY 1, 2),
fit AS (SELECT territory_id, regr_slope(m, x) AS slope, regr_intercept(m, x) AS intercept,
               count(*) AS n FROM pts GROUP BY 1 HAVING count(*) >= 3)
SELECT f.territory_id, f.n::INTEGER AS n_years, f.intercept + f.slope * 7 AS forecast_2024,
       sqrt(sum(power(p.m - (f.intercept + f.slope * p.x), 2)) / (f.n - 2)) AS residual_sd
FROM fit f JOIN pts p USING (territory_id)
GROUP BY f.territory_id, f.n, f.intercept, f.slope
