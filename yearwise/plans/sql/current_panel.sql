-- Latest release per unit and year (highest release_no, then latest publication).
SELECT unit_id, year, region, wine, beer, vodka, sparkling_wine, brandy, cider, liqueurs,
       total_pure_alcohol, release_no, published_at
FROM annual_panel WHERE year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unit_id, year ORDER BY release_no DESC, published_at DESC) = 1
