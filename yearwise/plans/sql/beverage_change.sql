-- Per beverage: rounded means over 2017-2021 and 2022-2023 and the change between them.
WITH long AS (SELECT 1 AS position, 'wine' AS measure, year, wine AS v FROM annual_panel
  UNION ALL SELECT 2, 'beer', year, beer FROM annual_panel
  UNION ALL SELECT 3, 'vodka', year, vodka FROM annual_panel
  UNION ALL SELECT 4, 'sparkling_wine', year, sparkling_wine FROM annual_panel
  UNION ALL SELECT 5, 'brandy', year, brandy FROM annual_panel
  UNION ALL SELECT 6, 'cider', year, cider FROM annual_panel
  UNION ALL SELECT 7, 'liqueurs', year, liqueurs FROM annual_panel),
means AS (
  SELECT position, measure,
         printf('%.2f', sum(CASE WHEN year BETWEEN 2017 AND 2021 THEN v::DECIMAL(28,10) END)::DOUBLE / count(CASE WHEN year BETWEEN 2017 AND 2021 THEN v::DECIMAL(28,10) END))::DOUBLE + 0.0 AS mean_before,
         printf('%.2f', sum(CASE WHEN year BETWEEN 2022 AND 2023 THEN v::DECIMAL(28,10) END)::DOUBLE / count(CASE WHEN year BETWEEN 2022 AND 2023 THEN v::DECIMAL(28,10) END))::DOUBLE + 0.0 AS mean_after
  FROM long GROUP BY position, measure)
SELECT position, measure, mean_before, mean_after,
       printf('%.2f', (mean_after - mean_before) / nullif(mean_before, 0) * 100)::DOUBLE + 0.0 AS pct_change
FROM means
