-- Mean pure-alcohol index before and from 2022 and the change, per territory.
WITH rows AS (
  SELECT u.territory_id, p.year, ((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE) AS idx
  FROM annual_panel p JOIN reporting_units u USING (unit_id)),
sides AS (
  SELECT territory_id, sum(CASE WHEN year < 2022 THEN idx::DECIMAL(28,10) END)::DOUBLE / count(CASE WHEN year < 2022 THEN idx::DECIMAL(28,10) END) AS b,
         sum(CASE WHEN year >= 2022 THEN idx::DECIMAL(28,10) END)::DOUBLE / count(CASE WHEN year >= 2022 THEN idx::DECIMAL(28,10) END) AS a
  FROM rows GROUP BY territory_id)
SELECT territory_id, printf('%.2f', b)::DOUBLE + 0.0 AS mean_before, printf('%.2f', a)::DOUBLE + 0.0 AS mean_after,
       printf('%.2f', (a / nullif(b, 0) - 1) * 100)::DOUBLE + 0.0 AS pct_change
FROM sides
