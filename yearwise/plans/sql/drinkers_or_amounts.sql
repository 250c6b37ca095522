-- Change of mean volumes from 2017–2021 to 2022–2023, split into more drinkers and larger amounts.
WITH latest AS (
  SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1),
volumes AS (
  SELECT territory_id, year >= 2022 AS after,
         CASE WHEN isfinite(wine) AND wine >= 0 AND wine <> 999 THEN wine END AS wine,
         CASE WHEN isfinite(beer) AND beer >= 0 AND beer <> 999 THEN beer END AS beer,
         CASE WHEN isfinite(vodka) AND vodka >= 0 AND vodka <> 999 THEN vodka END AS vodka,
         CASE WHEN isfinite(sparkling_wine) AND sparkling_wine >= 0 AND sparkling_wine <> 999 THEN sparkling_wine END AS sparkling_wine,
         CASE WHEN isfinite(brandy) AND brandy >= 0 AND brandy <> 999 THEN brandy END AS brandy,
         CASE WHEN isfinite(cider) AND cider >= 0 AND cider <> 999 THEN cider END AS cider,
         CASE WHEN isfinite(liqueurs) AND liqueurs >= 0 AND liqueurs <> 999 THEN liqueurs END AS liqueurs
  FROM latest WHERE year BETWEEN 2017 AND 2023),
long AS (
  SELECT territory_id, after, subject, value
  FROM (SELECT *, wine * 0.12 + beer * 0.05 + vodka * 0.40 + sparkling_wine * 0.12 + brandy * 0.40 + cider * 0.05
                  + liqueurs * 0.20 AS "index" FROM volumes)
       UNPIVOT (value FOR subject IN (wine, beer, vodka, sparkling_wine, brandy, cider, liqueurs, "index"))),
everyone AS (SELECT territory_id, false AS whole, after, subject, value FROM long
             UNION ALL SELECT NULL, true, after, subject, value FROM long),
sides AS (
  SELECT territory_id, subject, avg((value > 0)::int) FILTER (NOT after) AS share_before,
         avg((value > 0)::int) FILTER (after) AS share_after,
         avg(value) FILTER (value > 0 AND NOT after) AS amount_before, avg(value) FILTER (value > 0 AND after) AS amount_after
  FROM everyone GROUP BY territory_id, whole, subject)
SELECT *, (share_after - share_before) * (amount_before + amount_after) / 2 AS by_drinkers,
       (amount_after - amount_before) * (share_before + share_after) / 2 AS by_amount
FROM sides WHERE share_before IS NOT NULL AND share_after IS NOT NULL
