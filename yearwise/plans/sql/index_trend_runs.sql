-- Runs of consecutive years in which the mean index kept rising, falling or stayed flat.
WITH m AS (SELECT year::INTEGER AS period, avg(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE)) AS mean
           FROM annual_panel WHERE year BETWEEN 2017 AND 2023 GROUP BY 1),
d AS (
  SELECT m.period,
         CASE WHEN m.mean IS NULL OR p.mean IS NULL OR isnan(m.mean) OR isnan(p.mean) THEN NULL
              WHEN m.mean > p.mean THEN 'up' WHEN m.mean < p.mean THEN 'down' ELSE 'flat' END
           AS direction
  FROM m LEFT JOIN m p ON p.period = m.period - 1),
s AS (
  SELECT period, direction,
         CASE WHEN lag(direction) OVER w IS NULL OR lag(direction) OVER w <> direction
                   OR lag(period) OVER w <> period - 1 THEN 1 ELSE 0 END AS starts
  FROM d WINDOW w AS (ORDER BY period)),
g AS (SELECT period, direction, sum(starts) OVER (ORDER BY period) AS run FROM s)
SELECT direction, min(period)::INTEGER AS first_period, max(period)::INTEGER AS last_period,
       count(*)::INTEGER AS n_periods
FROM g WHERE direction IS NOT NULL GROUP BY run, direction
