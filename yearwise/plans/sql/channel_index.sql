-- Mean survey index per normalised channel and year 2017-2023.
WITH latest AS (
  SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1),
answers AS (
  SELECT year, lower(regexp_replace(channel, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g')) AS channel,
         CASE WHEN wine IN (-1.0, 999.0) THEN NULL ELSE wine END AS wine, CASE WHEN beer IN (-1.0, 999.0) THEN NULL ELSE beer END AS beer, CASE WHEN vodka IN (-1.0, 999.0) THEN NULL ELSE vodka END AS vodka, CASE WHEN sparkling_wine IN (-1.0, 999.0) THEN NULL ELSE sparkling_wine END AS sparkling_wine, CASE WHEN brandy IN (-1.0, 999.0) THEN NULL ELSE brandy END AS brandy, CASE WHEN cider IN (-1.0, 999.0) THEN NULL ELSE cider END AS cider,
         CASE WHEN liqueurs IN (-1.0, 999.0) THEN NULL ELSE liqueurs END AS liqueurs
  FROM latest)
SELECT year, channel, count(*) AS n_answers, count(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE)) AS n_indexed, avg(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE)) AS mean_index
FROM answers WHERE year BETWEEN 2017 AND 2023 GROUP BY year, channel
