-- National index per year, each current unit value weighted by the unit's population.
WITH cur AS (
  SELECT * FROM annual_panel WHERE year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unit_id, year
                             ORDER BY release_no DESC, published_at DESC) = 1),
rows AS (SELECT c.year, ((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE) AS idx, u.population
         FROM cur c JOIN reporting_units u USING (unit_id))
SELECT year::INTEGER AS period, sum(idx * population) / nullif(sum(population), 0) AS weighted_index,
       sum(population)::BIGINT AS population_covered, count(*) AS n_units
FROM rows
WHERE population IS NOT NULL AND idx IS NOT NULL AND NOT isnan(idx) AND year BETWEEN 2017 AND 2023
GROUP BY 1
