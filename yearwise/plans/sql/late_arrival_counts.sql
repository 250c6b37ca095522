-- Rows and answers per year and lateness (over 30 days from interview to arrival).
WITH flagged AS (
  SELECT year, response_id,
         coalesce(collected_at IS NOT NULL
                  AND received_at > collected_at + INTERVAL 30 DAYS, false) AS late,
         floor(date_diff('microsecond', collected_at, received_at) / 86400000000.0)::INTEGER
           AS delay_days
  FROM survey_responses)
SELECT year, late, count(*) AS n_rows, count(DISTINCT response_id) AS n_answers,
       max(delay_days) AS max_delay_days
FROM flagged GROUP BY year, late
