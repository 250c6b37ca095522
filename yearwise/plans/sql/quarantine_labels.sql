-- Distinct panel rows with the first quarantine rule each breaks (null when clean).
SELECT DISTINCT *,
  CASE
    WHEN year IS NULL THEN 'null_year'
    WHEN year NOT BETWEEN 2017 AND 2023 THEN 'year_out_of_range'
    WHEN coalesce(isnan(wine) OR isnan(beer) OR isnan(vodka) OR isnan(sparkling_wine)
                  OR isnan(brandy) OR isnan(cider) OR isnan(liqueurs), false) THEN 'nan_measure'
    WHEN coalesce(wine < 0, false) OR coalesce(beer < 0, false) OR coalesce(vodka < 0, false)
      OR coalesce(sparkling_wine < 0, false) OR coalesce(brandy < 0, false)
      OR coalesce(cider < 0, false) OR coalesce(liqueurs < 0, false) THEN 'negative_measure'
    WHEN wine IS NULL OR beer IS NULL OR vodka IS NULL OR sparkling_wine IS NULL
      OR brandy IS NULL OR cider IS NULL OR liqueurs IS NULL THEN 'null_measure'
  END AS reason
FROM annual_panel
