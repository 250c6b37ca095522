-- Mean survey index before and from 2022 per territory, plus a national row.
WITH latest AS (
  SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1),
answers AS (
  SELECT response_id, respondent_id, territory_id, unit_id, year, total_reported,
         CASE WHEN wine IN (-1.0, 999.0) THEN NULL ELSE wine END AS wine, CASE WHEN beer IN (-1.0, 999.0) THEN NULL ELSE beer END AS beer, CASE WHEN vodka IN (-1.0, 999.0) THEN NULL ELSE vodka END AS vodka, CASE WHEN sparkling_wine IN (-1.0, 999.0) THEN NULL ELSE sparkling_wine END AS sparkling_wine,
         CASE WHEN brandy IN (-1.0, 999.0) THEN NULL ELSE brandy END AS brandy, CASE WHEN cider IN (-1.0, 999.0) THEN NULL ELSE cider END AS cider, CASE WHEN liqueurs IN (-1.0, 999.0) THEN NULL ELSE liqueurs END AS liqueurs,
         lower(regexp_replace(channel, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g')) AS channel
  FROM latest),
indexed AS (SELECT *, ((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE) AS idx FROM answers),
sides AS (
  SELECT territory_id, avg(CASE WHEN year < 2022 THEN idx END) AS b,
         avg(CASE WHEN year >= 2022 THEN idx END) AS a
  FROM indexed GROUP BY ROLLUP (territory_id))
SELECT territory_id, printf('%.2f', b)::DOUBLE + 0.0 AS mean_before,
       printf('%.2f', a)::DOUBLE + 0.0 AS mean_after,
       printf('%.2f', (a / nullif(b, 0) - 1) * 100)::DOUBLE + 0.0 AS pct_change
FROM sides
