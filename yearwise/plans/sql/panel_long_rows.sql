-- Distinct panel rows unpivoted to one row per beverage.
WITH rows AS (SELECT DISTINCT * FROM annual_panel)
SELECT unit_id, year, release_no, published_at, 1 AS position, 'wine' AS measure, wine AS litres FROM rows
UNION ALL SELECT unit_id, year, release_no, published_at, 2, 'beer', beer FROM rows
UNION ALL SELECT unit_id, year, release_no, published_at, 3, 'vodka', vodka FROM rows
UNION ALL SELECT unit_id, year, release_no, published_at, 4, 'sparkling_wine', sparkling_wine FROM rows
UNION ALL SELECT unit_id, year, release_no, published_at, 5, 'brandy', brandy FROM rows
UNION ALL SELECT unit_id, year, release_no, published_at, 6, 'cider', cider FROM rows
UNION ALL SELECT unit_id, year, release_no, published_at, 7, 'liqueurs', liqueurs FROM rows
