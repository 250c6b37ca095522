-- Yearly mean index relative to 2017 = 100.
WITH m AS (SELECT year::INTEGER AS period, avg(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE)) AS mean
           FROM annual_panel WHERE year BETWEEN 2017 AND 2023 GROUP BY 1)
SELECT period, mean, mean / nullif((SELECT mean FROM m WHERE period = 2017), 0) * 100 AS relative
FROM m
