-- Days from the end of each year to the first publication, per territory and year.
WITH firsts AS (
  SELECT unit_id, year, min(published_at) AS first_pub
  FROM annual_panel WHERE year IS NOT NULL GROUP BY 1, 2),
lags AS (
  SELECT u.territory_id, f.year,
         date_diff('day', make_date(f.year + 1, 1, 1), f.first_pub::DATE) AS lag_days
  FROM firsts f JOIN reporting_units u USING (unit_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY territory_id, year ORDER BY lag_days) AS r,
         count(*) OVER (PARTITION BY territory_id, year) AS n
  FROM lags)
SELECT territory_id, year, max(n) AS n_units,
       max(CASE WHEN r = ceil(n / 2) THEN lag_days END)::INTEGER AS median_lag_days,
       max(lag_days)::INTEGER AS max_lag_days
FROM ranked GROUP BY 1, 2
