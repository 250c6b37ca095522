-- Current-panel volumes with missing cells filled: interpolated within the unit, else the
-- nearest year with a value, else the territory mean of that beverage and year.
WITH cur AS (
  SELECT * FROM annual_panel WHERE year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unit_id, year
                             ORDER BY release_no DESC, published_at DESC) = 1),
rows AS (SELECT c.*, u.territory_id FROM cur c LEFT JOIN reporting_units u USING (unit_id)),
long AS (
  SELECT unit_id, territory_id, year, 1 AS position, 'wine' AS measure, wine AS v FROM rows
  UNION ALL SELECT unit_id, territory_id, year, 2, 'beer', beer FROM rows
  UNION ALL SELECT unit_id, territory_id, year, 3, 'vodka', vodka FROM rows
  UNION ALL SELECT unit_id, territory_id, year, 4, 'sparkling_wine', sparkling_wine FROM rows
  UNION ALL SELECT unit_id, territory_id, year, 5, 'brandy', brandy FROM rows
  UNION ALL SELECT unit_id, territory_id, year, 6, 'cider', cider FROM rows
  UNION ALL SELECT unit_id, territory_id, year, 7, 'liqueurs', liqueurs FROM rows),
known AS (SELECT *, CASE WHEN isnan(v) THEN NULL ELSE v END AS k FROM long),
w AS (
  SELECT *,
    last_value(CASE WHEN k IS NOT NULL THEN year END IGNORE NULLS) OVER before_w AS py,
    last_value(k IGNORE NULLS) OVER before_w AS pv,
    first_value(CASE WHEN k IS NOT NULL THEN year END IGNORE NULLS) OVER after_w AS ny,
    first_value(k IGNORE NULLS) OVER after_w AS nv
  FROM known
  WINDOW before_w AS (PARTITION BY unit_id, position ORDER BY year
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         after_w AS (PARTITION BY unit_id, position ORDER BY year
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
t AS (SELECT territory_id, year, position, avg(k) AS tm FROM known
      WHERE territory_id IS NOT NULL GROUP BY 1, 2, 3),
m AS (
  SELECT w.*, t.tm,
    CASE WHEN k IS NOT NULL THEN 'observed'
         WHEN pv IS NOT NULL AND nv IS NOT NULL THEN 'interpolated'
         WHEN pv IS NOT NULL OR nv IS NOT NULL THEN 'nearest_year'
         WHEN t.tm IS NOT NULL THEN 'territory_mean'
         ELSE 'missing' END AS method
  FROM w LEFT JOIN t ON t.territory_id = w.territory_id AND t.year = w.year
                     AND t.position = w.position)
SELECT unit_id, territory_id, year, position, measure,
  CASE method WHEN 'observed' THEN k
              WHEN 'interpolated' THEN pv + (nv - pv) * (year - py) / (ny - py)
              WHEN 'nearest_year' THEN coalesce(pv, nv)
              WHEN 'territory_mean' THEN tm END AS litres,
  method
FROM m
