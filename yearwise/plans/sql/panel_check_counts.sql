-- Rows failing each of the nine panel checks.
WITH flags AS (
  SELECT year IS NULL AS null_year,
         year IS NOT NULL AND year NOT BETWEEN 2017 AND 2023 AS year_out_of_range,
         (wine IS NULL OR beer IS NULL OR vodka IS NULL OR sparkling_wine IS NULL
          OR brandy IS NULL OR cider IS NULL OR liqueurs IS NULL) AS null_measure,
         coalesce(isnan(wine) OR isnan(beer) OR isnan(vodka) OR isnan(sparkling_wine)
          OR isnan(brandy) OR isnan(cider) OR isnan(liqueurs), false) AS nan_measure,
         coalesce(wine < 0 OR beer < 0 OR vodka < 0 OR sparkling_wine < 0 OR brandy < 0
          OR cider < 0 OR liqueurs < 0, false) AS negative_measure,
         region IS NULL AS null_region,
         unit_id NOT IN (SELECT unit_id FROM reporting_units) AS unknown_unit
  FROM annual_panel),
distinct_rows AS (
  SELECT unit_id, year, release_no, count(*) AS n FROM annual_panel
  GROUP BY unit_id, region, year, wine, beer, vodka, sparkling_wine, brandy, cider, liqueurs,
           total_pure_alcohol, release_no, published_at),
copies AS (SELECT n - 1 AS extra FROM distinct_rows),
variants AS (
  SELECT count(*) AS variants, sum(n) AS n FROM distinct_rows
  GROUP BY unit_id, year, release_no)
SELECT 'null_year' AS "check", count(*) FILTER (WHERE null_year) AS n_rows FROM flags
UNION ALL SELECT 'year_out_of_range', count(*) FILTER (WHERE year_out_of_range) FROM flags
UNION ALL SELECT 'null_measure', count(*) FILTER (WHERE null_measure) FROM flags
UNION ALL SELECT 'nan_measure', count(*) FILTER (WHERE nan_measure) FROM flags
UNION ALL SELECT 'negative_measure', count(*) FILTER (WHERE negative_measure) FROM flags
UNION ALL SELECT 'null_region', count(*) FILTER (WHERE null_region) FROM flags
UNION ALL SELECT 'unknown_unit', count(*) FILTER (WHERE unknown_unit) FROM flags
UNION ALL SELECT 'exact_copy', coalesce(sum(extra), 0) FROM copies
UNION ALL SELECT 'conflicting_release', coalesce(sum(n) FILTER (WHERE variants > 1), 0) FROM variants
