-- The report's numbers on the current panel: summary, measures, yearly means and changes.
WITH cur AS (
  SELECT * FROM annual_panel WHERE year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unit_id, year
                             ORDER BY release_no DESC, published_at DESC) = 1),
idx AS (SELECT year, ((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE) AS v FROM cur),
sides AS (SELECT sum(CASE WHEN year < 2022 THEN v::DECIMAL(28,10) END)::DOUBLE / count(CASE WHEN year < 2022 THEN v::DECIMAL(28,10) END) AS b,
                 sum(CASE WHEN year >= 2022 THEN v::DECIMAL(28,10) END)::DOUBLE / count(CASE WHEN year >= 2022 THEN v::DECIMAL(28,10) END) AS a FROM idx),
long AS (SELECT 1 AS position, 'wine' AS measure, year, wine AS v FROM cur
  UNION ALL SELECT 2, 'beer', year, beer FROM cur
  UNION ALL SELECT 3, 'vodka', year, vodka FROM cur
  UNION ALL SELECT 4, 'sparkling_wine', year, sparkling_wine FROM cur
  UNION ALL SELECT 5, 'brandy', year, brandy FROM cur
  UNION ALL SELECT 6, 'cider', year, cider FROM cur
  UNION ALL SELECT 7, 'liqueurs', year, liqueurs FROM cur),
means AS (
  SELECT position, measure,
         printf('%.2f', sum(CASE WHEN year BETWEEN 2017 AND 2021 THEN v::DECIMAL(28,10) END)::DOUBLE / count(CASE WHEN year BETWEEN 2017 AND 2021 THEN v::DECIMAL(28,10) END))::DOUBLE + 0.0 AS b,
         printf('%.2f', sum(CASE WHEN year BETWEEN 2022 AND 2023 THEN v::DECIMAL(28,10) END)::DOUBLE / count(CASE WHEN year BETWEEN 2022 AND 2023 THEN v::DECIMAL(28,10) END))::DOUBLE + 0.0 AS a
  FROM long GROUP BY 1, 2),
yearly AS (SELECT year::INTEGER AS period, sum(v::DECIMAL(28,10))::DOUBLE / count(v) AS mean FROM idx
           WHERE year BETWEEN 2017 AND 2023 GROUP BY 1),
changes AS (SELECT y.period, (y.mean - p.mean) / nullif(p.mean, 0) * 100 AS pct
            FROM yearly y LEFT JOIN yearly p ON p.period = y.period - 1 WHERE y.period > 2017)
SELECT 'summary' AS section, 'index' AS subject, 'mean_before' AS statistic, printf('%.2f', b)::DOUBLE + 0.0 AS value FROM sides
UNION ALL SELECT 'summary', 'index', 'mean_after', printf('%.2f', a)::DOUBLE + 0.0 FROM sides
UNION ALL SELECT 'summary', 'index', 'pct_change', printf('%.2f', (a / nullif(b, 0) - 1) * 100)::DOUBLE + 0.0 FROM sides
UNION ALL SELECT 'measures', measure, 'mean_before', b FROM means
UNION ALL SELECT 'measures', measure, 'mean_after', a FROM means
UNION ALL SELECT 'measures', measure, 'pct_change', printf('%.2f', (a - b) / nullif(b, 0) * 100)::DOUBLE + 0.0 FROM means
UNION ALL SELECT 'yearly_mean', period::VARCHAR, 'mean', printf('%.2f', mean)::DOUBLE + 0.0 FROM yearly
UNION ALL SELECT 'yearly_change', period::VARCHAR, 'pct_change', printf('%.2f', pct)::DOUBLE + 0.0 FROM changes
