-- The current panel in the exported columns: what the CSV export reads back.
SELECT unit_id, region, year, wine, beer, vodka, sparkling_wine, brandy, cider, liqueurs,
       total_pure_alcohol
FROM annual_panel WHERE year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unit_id, year ORDER BY release_no DESC, published_at DESC) = 1
