-- Distinct answers and respondents and the latest arrival per territory.
SELECT territory_id, count(DISTINCT response_id) AS n_answers,
       count(DISTINCT respondent_id) AS n_respondents, max(received_at) AS last_received
FROM survey_responses GROUP BY territory_id
