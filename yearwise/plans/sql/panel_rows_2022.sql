-- Panel rows of 2022.
SELECT * FROM annual_panel WHERE year = 2022
