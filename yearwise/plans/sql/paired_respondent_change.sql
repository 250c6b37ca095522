-- Within-person index change for respondents seen in both ranges, per territory and nationally.
WITH latest AS (
  SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1),
answers AS (
  SELECT response_id, respondent_id, territory_id, year,
         CASE WHEN wine IN (-1.0, 999.0) THEN NULL ELSE wine END AS wine, CASE WHEN beer IN (-1.0, 999.0) THEN NULL ELSE beer END AS beer, CASE WHEN vodka IN (-1.0, 999.0) THEN NULL ELSE vodka END AS vodka, CASE WHEN sparkling_wine IN (-1.0, 999.0) THEN NULL ELSE sparkling_wine END AS sparkling_wine,
         CASE WHEN brandy IN (-1.0, 999.0) THEN NULL ELSE brandy END AS brandy, CASE WHEN cider IN (-1.0, 999.0) THEN NULL ELSE cider END AS cider, CASE WHEN liqueurs IN (-1.0, 999.0) THEN NULL ELSE liqueurs END AS liqueurs
  FROM latest),
indexed AS (SELECT *, ((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE) AS idx FROM answers),
kept AS (SELECT * FROM indexed WHERE idx IS NOT NULL AND year BETWEEN 2017 AND 2023),
per_t AS (
  SELECT respondent_id, territory_id,
         avg(CASE WHEN year <= 2021 THEN idx END) AS b, avg(CASE WHEN year >= 2022 THEN idx END) AS a
  FROM kept GROUP BY 1, 2),
per_n AS (
  SELECT respondent_id, NULL::BIGINT AS territory_id,
         avg(CASE WHEN year <= 2021 THEN idx END) AS b, avg(CASE WHEN year >= 2022 THEN idx END) AS a
  FROM kept GROUP BY 1),
pairs AS (SELECT * FROM per_t UNION ALL SELECT * FROM per_n)
SELECT territory_id, count(*) AS n_respondents, avg(a - b) AS mean_change,
       avg(CASE WHEN a > b THEN 1.0 ELSE 0.0 END) AS share_up
FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY territory_id
