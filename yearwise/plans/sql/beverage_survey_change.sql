-- Per beverage: rounded survey means over both ranges and the change between them.
WITH latest AS (
  SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1),
answers AS (
  SELECT response_id, respondent_id, territory_id, unit_id, year, collected_at, received_at,
         CASE WHEN wine IN (-1.0, 999.0) THEN NULL ELSE wine END AS wine, CASE WHEN beer IN (-1.0, 999.0) THEN NULL ELSE beer END AS beer, CASE WHEN vodka IN (-1.0, 999.0) THEN NULL ELSE vodka END AS vodka, CASE WHEN sparkling_wine IN (-1.0, 999.0) THEN NULL ELSE sparkling_wine END AS sparkling_wine,
         CASE WHEN brandy IN (-1.0, 999.0) THEN NULL ELSE brandy END AS brandy, CASE WHEN cider IN (-1.0, 999.0) THEN NULL ELSE cider END AS cider, CASE WHEN liqueurs IN (-1.0, 999.0) THEN NULL ELSE liqueurs END AS liqueurs, total_reported,
         lower(regexp_replace(channel, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g')) AS channel, note
  FROM latest),
long AS (
  SELECT 1 AS position, 'wine' AS measure, year, wine AS v FROM answers
  UNION ALL SELECT 2, 'beer', year, beer FROM answers
  UNION ALL SELECT 3, 'vodka', year, vodka FROM answers
  UNION ALL SELECT 4, 'sparkling_wine', year, sparkling_wine FROM answers
  UNION ALL SELECT 5, 'brandy', year, brandy FROM answers
  UNION ALL SELECT 6, 'cider', year, cider FROM answers
  UNION ALL SELECT 7, 'liqueurs', year, liqueurs FROM answers),
means AS (
  SELECT position, measure,
         printf('%.2f', avg(CASE WHEN year BETWEEN 2017 AND 2021 THEN v END))::DOUBLE + 0.0 AS mean_before,
         printf('%.2f', avg(CASE WHEN year BETWEEN 2022 AND 2023 THEN v END))::DOUBLE + 0.0 AS mean_after
  FROM long GROUP BY 1, 2)
SELECT position, measure, mean_before, mean_after,
       printf('%.2f', (mean_after - mean_before) / nullif(mean_before, 0) * 100)::DOUBLE + 0.0 AS pct_change
FROM means
