-- Mean index per year and its change from the previous calendar year, rounded last.
WITH m AS (
  SELECT year::INTEGER AS period, avg(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE)) AS mean
  FROM annual_panel WHERE year BETWEEN 2017 AND 2023 GROUP BY year),
c AS (SELECT m.period, m.mean, p.mean AS prev_mean FROM m LEFT JOIN m p ON p.period = m.period - 1)
SELECT period, printf('%.2f', mean)::DOUBLE + 0.0 AS mean, printf('%.2f', prev_mean)::DOUBLE + 0.0 AS prev_mean,
       printf('%.2f', (mean - prev_mean) / nullif(prev_mean, 0) * 100)::DOUBLE + 0.0 AS pct_change
FROM c
