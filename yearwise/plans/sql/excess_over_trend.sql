-- Means of 2022 and 2023 against the straight line through those of 2017–2021, per territory and for all rows.
WITH indexed AS (
  SELECT p.*, u.territory_id, wine * 0.12 + beer * 0.05 + vodka * 0.40 + sparkling_wine * 0.12 + brandy * 0.40
         + cider * 0.05 + liqueurs * 0.20 AS "index"
  FROM annual_panel p LEFT JOIN reporting_units u USING (unit_id) WHERE year BETWEEN 2017 AND 2023),
long AS (
  SELECT territory_id, year, subject, value
  FROM indexed UNPIVOT (value FOR subject IN (wine, beer, vodka, sparkling_wine, brandy, cider, liqueurs, "index"))
  WHERE isfinite(value)),
means AS (
  SELECT territory_id, false AS whole, subject, year, avg(value) AS m FROM long WHERE territory_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT NULL, true, subject, year, avg(value) FROM long GROUP BY ALL),
lines AS (
  SELECT territory_id, whole, subject, count(*) AS n_years, regr_slope(m, year - 2019) AS slope, avg(m) AS centre,
         avg(year - 2019) AS middle
  FROM means WHERE year <= 2021 GROUP BY ALL HAVING count(*) >= 3)
SELECT m.territory_id, m.subject, m.year, n_years, m AS actual, centre + slope * (m.year - 2019 - middle) AS expected,
       m / nullif(centre + slope * (m.year - 2019 - middle), 0) * 100 AS pct_of_expected
FROM means m JOIN lines l ON m.territory_id IS NOT DISTINCT FROM l.territory_id AND m.whole = l.whole AND m.subject = l.subject
WHERE m.year >= 2022
