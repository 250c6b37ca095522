-- Active, new and returning respondents per survey year.
WITH act AS (SELECT DISTINCT respondent_id, year FROM survey_responses WHERE year BETWEEN 2017 AND 2023),
firsts AS (SELECT respondent_id, min(year) AS first_year FROM act GROUP BY respondent_id),
per AS (
  SELECT a.year, count(*) AS active,
         count(*) FILTER (WHERE f.first_year = a.year) AS new,
         count(p.respondent_id) AS returning
  FROM act a JOIN firsts f USING (respondent_id)
  LEFT JOIN act p ON p.respondent_id = a.respondent_id AND p.year = a.year - 1
  GROUP BY a.year)
SELECT c.year, c.active, c.new, c.returning, c.returning / nullif(p.active, 0) AS retention
FROM per c LEFT JOIN per p ON p.year = c.year - 1
