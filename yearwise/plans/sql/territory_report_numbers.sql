-- The report's numbers per territory, every panel row counted as given.
WITH rows AS (SELECT u.territory_id, p.* FROM annual_panel p JOIN reporting_units u USING (unit_id)),
idx AS (SELECT territory_id, year, ((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE) AS v FROM rows),
sides AS (SELECT territory_id, sum(CASE WHEN year < 2022 THEN v::DECIMAL(28,10) END)::DOUBLE / count(CASE WHEN year < 2022 THEN v::DECIMAL(28,10) END) AS b,
                 sum(CASE WHEN year >= 2022 THEN v::DECIMAL(28,10) END)::DOUBLE / count(CASE WHEN year >= 2022 THEN v::DECIMAL(28,10) END) AS a FROM idx GROUP BY 1),
long AS (SELECT territory_id, 1 AS position, 'wine' AS measure, year, wine AS v FROM rows
  UNION ALL SELECT territory_id, 2, 'beer', year, beer FROM rows
  UNION ALL SELECT territory_id, 3, 'vodka', year, vodka FROM rows
  UNION ALL SELECT territory_id, 4, 'sparkling_wine', year, sparkling_wine FROM rows
  UNION ALL SELECT territory_id, 5, 'brandy', year, brandy FROM rows
  UNION ALL SELECT territory_id, 6, 'cider', year, cider FROM rows
  UNION ALL SELECT territory_id, 7, 'liqueurs', year, liqueurs FROM rows),
means AS (
  SELECT territory_id, position, measure,
         printf('%.2f', sum(CASE WHEN year BETWEEN 2017 AND 2021 THEN v::DECIMAL(28,10) END)::DOUBLE / count(CASE WHEN year BETWEEN 2017 AND 2021 THEN v::DECIMAL(28,10) END))::DOUBLE + 0.0 AS b,
         printf('%.2f', sum(CASE WHEN year BETWEEN 2022 AND 2023 THEN v::DECIMAL(28,10) END)::DOUBLE / count(CASE WHEN year BETWEEN 2022 AND 2023 THEN v::DECIMAL(28,10) END))::DOUBLE + 0.0 AS a
  FROM long GROUP BY 1, 2, 3),
yearly AS (SELECT territory_id, year::INTEGER AS period, sum(v::DECIMAL(28,10))::DOUBLE / count(v) AS mean FROM idx
           WHERE year BETWEEN 2017 AND 2023 GROUP BY 1, 2),
changes AS (
  SELECT y.territory_id, y.period, (y.mean - p.mean) / nullif(p.mean, 0) * 100 AS pct
  FROM yearly y JOIN yearly p ON p.territory_id = y.territory_id AND p.period = y.period - 1
  WHERE p.mean IS NOT NULL)
SELECT territory_id, 'summary' AS section, 'index' AS subject, 'mean_before' AS statistic,
       printf('%.2f', b)::DOUBLE + 0.0 AS value FROM sides
UNION ALL SELECT territory_id, 'summary', 'index', 'mean_after', printf('%.2f', a)::DOUBLE + 0.0 FROM sides
UNION ALL SELECT territory_id, 'summary', 'index', 'pct_change',
                 printf('%.2f', (a / nullif(b, 0) - 1) * 100)::DOUBLE + 0.0 FROM sides
UNION ALL SELECT territory_id, 'measures', measure, 'mean_before', b FROM means
UNION ALL SELECT territory_id, 'measures', measure, 'mean_after', a FROM means
UNION ALL SELECT territory_id, 'measures', measure, 'pct_change',
                 printf('%.2f', (a - b) / nullif(b, 0) * 100)::DOUBLE + 0.0 FROM means
UNION ALL SELECT territory_id, 'yearly_mean', period::VARCHAR, 'mean', printf('%.2f', mean)::DOUBLE + 0.0 FROM yearly
UNION ALL SELECT territory_id, 'yearly_change', period::VARCHAR, 'pct_change', printf('%.2f', pct)::DOUBLE + 0.0
          FROM changes
