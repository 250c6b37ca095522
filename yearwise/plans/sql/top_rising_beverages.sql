-- The three beverages whose rounded range means rose most.
WITH long AS (SELECT 1 AS position, 'wine' AS measure, year, wine AS v FROM annual_panel
  UNION ALL SELECT 2, 'beer', year, beer FROM annual_panel
  UNION ALL SELECT 3, 'vodka', year, vodka FROM annual_panel
  UNION ALL SELECT 4, 'sparkling_wine', year, sparkling_wine FROM annual_panel
  UNION ALL SELECT 5, 'brandy', year, brandy FROM annual_panel
  UNION ALL SELECT 6, 'cider', year, cider FROM annual_panel
  UNION ALL SELECT 7, 'liqueurs', year, liqueurs FROM annual_panel),
means AS (
  SELECT position, measure,
         printf('%.2f', avg(CASE WHEN year BETWEEN 2017 AND 2021 THEN v END))::DOUBLE + 0.0 AS b,
         printf('%.2f', avg(CASE WHEN year BETWEEN 2022 AND 2023 THEN v END))::DOUBLE + 0.0 AS a
  FROM long GROUP BY 1, 2),
c AS (SELECT position, measure, printf('%.2f', (a - b) / nullif(b, 0) * 100)::DOUBLE + 0.0 AS pct_change FROM means),
r AS (SELECT row_number() OVER (ORDER BY (pct_change IS NULL OR isnan(pct_change)),
                                         pct_change DESC, position)::INTEGER AS rank,
             measure, pct_change FROM c)
SELECT * FROM r WHERE rank <= 3
