-- Each beverage's part in the change of the mean index across 2022.
WITH rows AS (
  SELECT * FROM annual_panel
  WHERE year IS NOT NULL
    AND wine IS NOT NULL AND NOT isnan(wine) AND beer IS NOT NULL AND NOT isnan(beer)
    AND vodka IS NOT NULL AND NOT isnan(vodka)
    AND sparkling_wine IS NOT NULL AND NOT isnan(sparkling_wine)
    AND brandy IS NOT NULL AND NOT isnan(brandy) AND cider IS NOT NULL AND NOT isnan(cider)
    AND liqueurs IS NOT NULL AND NOT isnan(liqueurs)),
base AS (SELECT avg(CASE WHEN year < 2022 THEN ((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE) END) AS b FROM rows),
long AS (
  SELECT 1 AS position, 'wine' AS measure, 0.12::DOUBLE AS w, year, wine AS v FROM rows
  UNION ALL SELECT 2, 'beer', 0.05::DOUBLE, year, beer FROM rows
  UNION ALL SELECT 3, 'vodka', 0.40::DOUBLE, year, vodka FROM rows
  UNION ALL SELECT 4, 'sparkling_wine', 0.12::DOUBLE, year, sparkling_wine FROM rows
  UNION ALL SELECT 5, 'brandy', 0.40::DOUBLE, year, brandy FROM rows
  UNION ALL SELECT 6, 'cider', 0.05::DOUBLE, year, cider FROM rows
  UNION ALL SELECT 7, 'liqueurs', 0.20::DOUBLE, year, liqueurs FROM rows),
m AS (SELECT position, measure, any_value(w) AS w,
             avg(CASE WHEN year < 2022 THEN v END) AS mean_before,
             avg(CASE WHEN year >= 2022 THEN v END) AS mean_after
      FROM long GROUP BY 1, 2)
SELECT position, measure, mean_before, mean_after, w * (mean_after - mean_before) AS contribution,
       w * (mean_after - mean_before) / nullif((SELECT b FROM base), 0) * 100 AS contribution_pct
FROM m
