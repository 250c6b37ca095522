-- Rank of each territory by mean index before and from 2022 and the shift between them.
WITH rows AS (
  SELECT u.territory_id, p.year, ((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE) AS idx
  FROM annual_panel p JOIN reporting_units u USING (unit_id)),
m AS (SELECT territory_id, avg(CASE WHEN year < 2022 THEN idx END) AS mean_before,
             avg(CASE WHEN year >= 2022 THEN idx END) AS mean_after
      FROM rows WHERE idx IS NOT NULL AND NOT isnan(idx) GROUP BY 1),
both_sides AS (SELECT * FROM m WHERE mean_before IS NOT NULL AND mean_after IS NOT NULL),
r AS (SELECT *, rank() OVER (ORDER BY mean_before DESC)::INTEGER AS rank_before,
             rank() OVER (ORDER BY mean_after DESC)::INTEGER AS rank_after FROM both_sides)
SELECT territory_id, mean_before, mean_after, rank_before, rank_after,
       (rank_before - rank_after)::INTEGER AS shift
FROM r
