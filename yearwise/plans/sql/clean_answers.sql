-- One row per answer: its latest received version, codes as nulls, channel normalised.
WITH latest AS (
  SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1),
answers AS (
  SELECT response_id, respondent_id, territory_id, unit_id, year, collected_at, received_at,
         CASE WHEN wine IN (-1.0, 999.0) THEN NULL ELSE wine END AS wine, CASE WHEN beer IN (-1.0, 999.0) THEN NULL ELSE beer END AS beer, CASE WHEN vodka IN (-1.0, 999.0) THEN NULL ELSE vodka END AS vodka, CASE WHEN sparkling_wine IN (-1.0, 999.0) THEN NULL ELSE sparkling_wine END AS sparkling_wine,
         CASE WHEN brandy IN (-1.0, 999.0) THEN NULL ELSE brandy END AS brandy, CASE WHEN cider IN (-1.0, 999.0) THEN NULL ELSE cider END AS cider, CASE WHEN liqueurs IN (-1.0, 999.0) THEN NULL ELSE liqueurs END AS liqueurs, total_reported,
         lower(regexp_replace(channel, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g')) AS channel, note
  FROM latest)
SELECT * FROM answers
