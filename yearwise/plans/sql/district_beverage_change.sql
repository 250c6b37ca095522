-- Per federal district and beverage: rounded range means and their change.
WITH rows AS (
  SELECT t.federal_district, p.*
  FROM annual_panel p JOIN reporting_units u USING (unit_id)
  JOIN territories t ON t.territory_id = u.territory_id),
long AS (
  SELECT federal_district, 1 AS position, 'wine' AS measure, year, wine AS v FROM rows
  UNION ALL SELECT federal_district, 2, 'beer', year, beer FROM rows
  UNION ALL SELECT federal_district, 3, 'vodka', year, vodka FROM rows
  UNION ALL SELECT federal_district, 4, 'sparkling_wine', year, sparkling_wine FROM rows
  UNION ALL SELECT federal_district, 5, 'brandy', year, brandy FROM rows
  UNION ALL SELECT federal_district, 6, 'cider', year, cider FROM rows
  UNION ALL SELECT federal_district, 7, 'liqueurs', year, liqueurs FROM rows),
means AS (
  SELECT federal_district, position, measure,
         printf('%.2f', sum(CASE WHEN year BETWEEN 2017 AND 2021 THEN v::DECIMAL(28,10) END)::DOUBLE / count(CASE WHEN year BETWEEN 2017 AND 2021 THEN v::DECIMAL(28,10) END))::DOUBLE + 0.0 AS mean_before,
         printf('%.2f', sum(CASE WHEN year BETWEEN 2022 AND 2023 THEN v::DECIMAL(28,10) END)::DOUBLE / count(CASE WHEN year BETWEEN 2022 AND 2023 THEN v::DECIMAL(28,10) END))::DOUBLE + 0.0 AS mean_after
  FROM long GROUP BY 1, 2, 3)
SELECT federal_district, position, measure, mean_before, mean_after,
       printf('%.2f', (mean_after - mean_before) / nullif(mean_before, 0) * 100)::DOUBLE + 0.0 AS pct_change
FROM means
