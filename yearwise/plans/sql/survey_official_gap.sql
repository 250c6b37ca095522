-- Survey mean index against the official current panel's, per territory and year.
WITH latest AS (
  SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1),
answers AS (
  SELECT territory_id, year, CASE WHEN wine IN (-1.0, 999.0) THEN NULL ELSE wine END AS wine, CASE WHEN beer IN (-1.0, 999.0) THEN NULL ELSE beer END AS beer, CASE WHEN vodka IN (-1.0, 999.0) THEN NULL ELSE vodka END AS vodka, CASE WHEN sparkling_wine IN (-1.0, 999.0) THEN NULL ELSE sparkling_wine END AS sparkling_wine,
         CASE WHEN brandy IN (-1.0, 999.0) THEN NULL ELSE brandy END AS brandy, CASE WHEN cider IN (-1.0, 999.0) THEN NULL ELSE cider END AS cider, CASE WHEN liqueurs IN (-1.0, 999.0) THEN NULL ELSE liqueurs END AS liqueurs FROM latest),
survey AS (SELECT territory_id, year, avg(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE)) AS survey_index FROM answers
           WHERE year BETWEEN 2017 AND 2023 GROUP BY 1, 2),
cur AS (
  SELECT * FROM annual_panel WHERE year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unit_id, year
                             ORDER BY release_no DESC, published_at DESC) = 1),
official AS (
  SELECT u.territory_id, c.year, avg(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE)) AS official_index
  FROM cur c JOIN reporting_units u USING (unit_id)
  WHERE ((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE) IS NOT NULL AND NOT isnan(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE)) AND c.year BETWEEN 2017 AND 2023
  GROUP BY 1, 2)
SELECT s.territory_id, s.year, s.survey_index, o.official_index,
       s.survey_index - o.official_index AS gap,
       s.survey_index / nullif(o.official_index, 0) AS ratio
FROM survey s JOIN official o USING (territory_id, year)
WHERE s.survey_index IS NOT NULL AND o.official_index IS NOT NULL
