-- Per territory and year 2017-2023: mean index and change from the previous year, rounded.
WITH m AS (
  SELECT u.territory_id, p.year::INTEGER AS period, avg(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE)) AS mean
  FROM annual_panel p JOIN reporting_units u USING (unit_id)
  WHERE p.year BETWEEN 2017 AND 2023 GROUP BY 1, 2),
c AS (SELECT m.territory_id, m.period, m.mean, p.mean AS prev_mean
      FROM m LEFT JOIN m p ON p.territory_id = m.territory_id AND p.period = m.period - 1)
SELECT territory_id, period, printf('%.2f', mean)::DOUBLE + 0.0 AS mean, printf('%.2f', prev_mean)::DOUBLE + 0.0 AS prev_mean,
       printf('%.2f', (mean - prev_mean) / nullif(prev_mean, 0) * 100)::DOUBLE + 0.0 AS pct_change
FROM c
