-- Per territory: least-squares line of the yearly mean index against years since 2017.
WITH pts AS (
  SELECT u.territory_id, p.year - 2017 AS x, avg(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE)) AS m
  FROM annual_panel p JOIN reporting_units u USING (unit_id)
  WHERE p.year BETWEEN 2017 AND 2023 AND ((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE) IS NOT NULL AND NOT isnan(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE))
  GROUP BY 1, 2)
SELECT territory_id, regr_slope(m, x) AS slope, regr_intercept(m, x) AS intercept,
       count(*)::INTEGER AS n_years,
       CASE WHEN var_pop(m) > 0 THEN regr_r2(m, x) END AS r2
FROM pts GROUP BY territory_id HAVING count(*) >= 2
