-- Per territory and survey year: mean index and change from the previous year, unrounded.
WITH latest AS (
  SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1),
answers AS (
  SELECT response_id, respondent_id, territory_id, year,
         CASE WHEN wine IN (-1.0, 999.0) THEN NULL ELSE wine END AS wine, CASE WHEN beer IN (-1.0, 999.0) THEN NULL ELSE beer END AS beer, CASE WHEN vodka IN (-1.0, 999.0) THEN NULL ELSE vodka END AS vodka, CASE WHEN sparkling_wine IN (-1.0, 999.0) THEN NULL ELSE sparkling_wine END AS sparkling_wine,
         CASE WHEN brandy IN (-1.0, 999.0) THEN NULL ELSE brandy END AS brandy, CASE WHEN cider IN (-1.0, 999.0) THEN NULL ELSE cider END AS cider, CASE WHEN liqueurs IN (-1.0, 999.0) THEN NULL ELSE liqueurs END AS liqueurs
  FROM latest),
indexed AS (SELECT *, ((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE) AS idx FROM answers),
m AS (SELECT territory_id, year, avg(idx) AS mean FROM indexed
      WHERE year BETWEEN 2017 AND 2023 GROUP BY 1, 2)
SELECT m.territory_id, m.year, m.mean, p.mean AS prev_mean,
       (m.mean - p.mean) / nullif(p.mean, 0) * 100 AS pct_change
FROM m LEFT JOIN m p ON p.territory_id = m.territory_id AND p.year = m.year - 1
