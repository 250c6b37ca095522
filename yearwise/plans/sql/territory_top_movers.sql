-- Per territory, the three beverages whose rounded range means rose most.
WITH rows AS (SELECT u.territory_id, p.* FROM annual_panel p JOIN reporting_units u USING (unit_id)),
long AS (
  SELECT territory_id, 1 AS position, 'wine' AS measure, year, wine AS v FROM rows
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
c AS (SELECT territory_id, position, measure, printf('%.2f', (a - b) / nullif(b, 0) * 100)::DOUBLE + 0.0 AS pct_change
      FROM means),
r AS (SELECT territory_id,
             row_number() OVER (PARTITION BY territory_id
                                ORDER BY (pct_change IS NULL OR isnan(pct_change)),
                                         pct_change DESC, position)::INTEGER AS rank,
             measure, pct_change FROM c)
SELECT * FROM r WHERE rank <= 3
