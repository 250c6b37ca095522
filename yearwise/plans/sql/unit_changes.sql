-- Change of each beverage and the index within units, from 2017–2021 to 2022–2023, with its error.
WITH indexed AS (
  SELECT *, wine * 0.12 + beer * 0.05 + vodka * 0.40 + sparkling_wine * 0.12 + brandy * 0.40 + cider * 0.05
            + liqueurs * 0.20 AS "index"
  FROM annual_panel WHERE year BETWEEN 2017 AND 2023),
long AS (
  SELECT unit_id, year, subject, value
  FROM indexed UNPIVOT (value FOR subject IN (wine, beer, vodka, sparkling_wine, brandy, cider, liqueurs, "index"))
  WHERE isfinite(value)),
changes AS (
  SELECT unit_id, subject, avg(value) FILTER (year >= 2022) - avg(value) FILTER (year <= 2021) AS d
  FROM long GROUP BY ALL),
tested AS (
  SELECT subject, count(d) AS n_units, avg(d) AS mean_change, stddev_samp(d) / sqrt(count(d)) AS std_error
  FROM changes GROUP BY subject)
SELECT *, CASE WHEN std_error > 0 THEN mean_change / std_error END AS t,
       mean_change - 1.96 * std_error AS ci_low, mean_change + 1.96 * std_error AS ci_high
FROM tested
