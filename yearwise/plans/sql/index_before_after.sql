-- Mean pure-alcohol index of the panel before and from 2022, and the change.
WITH rows AS (SELECT year, ((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE) AS idx FROM annual_panel),
sides AS (
  SELECT avg(CASE WHEN year < 2022 THEN idx END) AS b,
         avg(CASE WHEN year >= 2022 THEN idx END) AS a
  FROM rows)
SELECT printf('%.2f', b)::DOUBLE + 0.0 AS mean_before, printf('%.2f', a)::DOUBLE + 0.0 AS mean_after,
       printf('%.2f', (a / nullif(b, 0) - 1) * 100)::DOUBLE + 0.0 AS pct_change
FROM sides
