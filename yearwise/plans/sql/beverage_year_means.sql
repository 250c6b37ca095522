-- Per beverage and year 2017-2023: unrounded mean and non-null count.
WITH long AS (SELECT 1 AS position, 'wine' AS measure, year, wine AS v FROM annual_panel
  UNION ALL SELECT 2, 'beer', year, beer FROM annual_panel
  UNION ALL SELECT 3, 'vodka', year, vodka FROM annual_panel
  UNION ALL SELECT 4, 'sparkling_wine', year, sparkling_wine FROM annual_panel
  UNION ALL SELECT 5, 'brandy', year, brandy FROM annual_panel
  UNION ALL SELECT 6, 'cider', year, cider FROM annual_panel
  UNION ALL SELECT 7, 'liqueurs', year, liqueurs FROM annual_panel)
SELECT position, measure, year::INTEGER AS period, avg(v) AS mean, count(v) AS n_values
FROM long WHERE year BETWEEN 2017 AND 2023 GROUP BY position, measure, year
