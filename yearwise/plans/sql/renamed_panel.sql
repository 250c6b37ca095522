-- The panel with its publisher total renamed to consumption_l.
SELECT unit_id, region, year, wine, beer, vodka, sparkling_wine, brandy, cider, liqueurs,
       total_pure_alcohol AS consumption_l, release_no, published_at
FROM annual_panel
