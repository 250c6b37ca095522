-- Per unit, year and beverage: first and latest release values where they differ.
WITH rows AS (SELECT DISTINCT * FROM annual_panel WHERE year IS NOT NULL),
ends AS (
  SELECT unit_id, year,
         arg_min(rows, (release_no, published_at)) AS f,
         arg_max(rows, (release_no, published_at)) AS l
  FROM rows GROUP BY 1, 2),
multi AS (SELECT * FROM ends WHERE f.release_no <> l.release_no),
long AS (
  SELECT unit_id, year, 1 AS position, 'wine' AS measure, f.release_no AS fr, l.release_no AS lr, f.wine AS a, l.wine AS b FROM multi
  UNION ALL SELECT unit_id, year, 2, 'beer', f.release_no, l.release_no, f.beer, l.beer FROM multi
  UNION ALL SELECT unit_id, year, 3, 'vodka', f.release_no, l.release_no, f.vodka, l.vodka FROM multi
  UNION ALL SELECT unit_id, year, 4, 'sparkling_wine', f.release_no, l.release_no, f.sparkling_wine, l.sparkling_wine FROM multi
  UNION ALL SELECT unit_id, year, 5, 'brandy', f.release_no, l.release_no, f.brandy, l.brandy FROM multi
  UNION ALL SELECT unit_id, year, 6, 'cider', f.release_no, l.release_no, f.cider, l.cider FROM multi
  UNION ALL SELECT unit_id, year, 7, 'liqueurs', f.release_no, l.release_no, f.liqueurs, l.liqueurs FROM multi)
SELECT unit_id, year, position, measure, fr AS first_release, lr AS last_release,
       a AS first_value, b AS last_value, b - a AS delta
FROM long WHERE a IS DISTINCT FROM b
