-- Panel rows of the closed range 2017-2021.
SELECT * FROM annual_panel WHERE year BETWEEN 2017 AND 2021
