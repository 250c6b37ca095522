-- Plain average of the yearly mean index over each year and the two before it.
WITH m AS (SELECT year::INTEGER AS period, avg(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE)) AS mean
           FROM annual_panel WHERE year BETWEEN 2017 AND 2023 GROUP BY 1)
SELECT a.period, avg(b.mean) AS rolling_mean, count(b.mean)::INTEGER AS n_years
FROM m a JOIN m b ON b.period BETWEEN a.period - 2 AND a.period
GROUP BY a.period
