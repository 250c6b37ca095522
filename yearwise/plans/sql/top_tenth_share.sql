-- Per year, the share of surveyed alcohol reported by the top tenth of answers.
WITH latest AS (
  SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1),
answers AS (
  SELECT response_id, respondent_id, territory_id, unit_id, year, collected_at, received_at,
         CASE WHEN wine IN (-1.0, 999.0) THEN NULL ELSE wine END AS wine, CASE WHEN beer IN (-1.0, 999.0) THEN NULL ELSE beer END AS beer, CASE WHEN vodka IN (-1.0, 999.0) THEN NULL ELSE vodka END AS vodka, CASE WHEN sparkling_wine IN (-1.0, 999.0) THEN NULL ELSE sparkling_wine END AS sparkling_wine,
         CASE WHEN brandy IN (-1.0, 999.0) THEN NULL ELSE brandy END AS brandy, CASE WHEN cider IN (-1.0, 999.0) THEN NULL ELSE cider END AS cider, CASE WHEN liqueurs IN (-1.0, 999.0) THEN NULL ELSE liqueurs END AS liqueurs, total_reported,
         lower(regexp_replace(channel, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g')) AS channel, note
  FROM latest),
v AS (SELECT year, ((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE) AS idx FROM answers),
kept AS (SELECT * FROM v WHERE idx IS NOT NULL AND year BETWEEN 2017 AND 2023),
ranked AS (SELECT year, idx, row_number() OVER (PARTITION BY year ORDER BY idx DESC) AS r,
                  count(*) OVER (PARTITION BY year) AS n FROM kept)
SELECT year, max(n) AS n_answers,
       sum(CASE WHEN r <= ceil(n / 10) THEN idx END) / nullif(sum(idx), 0) AS top_share,
       avg(CASE WHEN idx = 0 THEN 1.0 ELSE 0.0 END) AS zero_share
FROM ranked GROUP BY year
