-- Each panel row labelled before or after the 2022 cutoff.
SELECT unit_id, year, release_no,
       CASE WHEN year < 2022 THEN 'before' WHEN year >= 2022 THEN 'after' END AS phase
FROM annual_panel
