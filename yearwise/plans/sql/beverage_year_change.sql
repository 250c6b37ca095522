-- Per beverage and year 2017-2023: unrounded mean and change from the previous year.
WITH long AS (SELECT 1 AS position, 'wine' AS measure, year, wine AS v FROM annual_panel
  UNION ALL SELECT 2, 'beer', year, beer FROM annual_panel
  UNION ALL SELECT 3, 'vodka', year, vodka FROM annual_panel
  UNION ALL SELECT 4, 'sparkling_wine', year, sparkling_wine FROM annual_panel
  UNION ALL SELECT 5, 'brandy', year, brandy FROM annual_panel
  UNION ALL SELECT 6, 'cider', year, cider FROM annual_panel
  UNION ALL SELECT 7, 'liqueurs', year, liqueurs FROM annual_panel),
m AS (SELECT position, measure, year::INTEGER AS period, avg(v) AS mean
      FROM long WHERE year BETWEEN 2017 AND 2023 GROUP BY 1, 2, 3)
SELECT m.position, m.measure, m.period, m.mean, p.mean AS prev_mean,
       (m.mean - p.mean) / nullif(p.mean, 0) * 100 AS pct_change
FROM m LEFT JOIN m p ON p.position = m.position AND p.period = m.period - 1
