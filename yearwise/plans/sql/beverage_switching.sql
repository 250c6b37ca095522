-- Respondents seen in 2017–2021 and 2022–2023 by their main beverage on each side.
WITH latest AS (
  SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1),
long AS (
  SELECT respondent_id, response_id, year >= 2022 AS after, b.subject, b.place, b.alcohol
  FROM latest, unnest([
    {subject: 'wine', place: 1, alcohol: wine * 0.12}, {subject: 'beer', place: 2, alcohol: beer * 0.05},
    {subject: 'vodka', place: 3, alcohol: vodka * 0.40}, {subject: 'sparkling_wine', place: 4, alcohol: sparkling_wine * 0.12},
    {subject: 'brandy', place: 5, alcohol: brandy * 0.40}, {subject: 'cider', place: 6, alcohol: cider * 0.05},
    {subject: 'liqueurs', place: 7, alcohol: liqueurs * 0.20}]) AS u(b)
  WHERE year BETWEEN 2017 AND 2023
    AND list_bool_and([x IS NOT NULL AND isfinite(x) AND x >= 0 AND x <> 999
                       FOR x IN [wine, beer, vodka, sparkling_wine, brandy, cider, liqueurs]])),
means AS (SELECT respondent_id, after, subject, place, avg(alcohol) AS m FROM long GROUP BY ALL),
sides AS (
  SELECT respondent_id, after, sum(m) AS total,
         CASE WHEN max(m) = 0 THEN 'none' ELSE first(subject ORDER BY round(m, 9) DESC, place) END AS main
  FROM means GROUP BY ALL),
moves AS (
  SELECT b.main AS main_before, a.main AS main_after, a.total - b.total AS change
  FROM sides b JOIN sides a ON a.respondent_id = b.respondent_id AND a.after AND NOT b.after)
SELECT main_before, main_after, count(*) AS n_respondents,
       count(*) / sum(count(*)) OVER (PARTITION BY main_before) AS share, avg(change) AS mean_change
FROM moves GROUP BY main_before, main_after
