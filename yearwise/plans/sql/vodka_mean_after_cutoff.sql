-- Mean vodka litres over the panel rows from 2022 on, rounded.
SELECT printf('%.2f', avg(vodka))::DOUBLE + 0.0 AS mean FROM annual_panel WHERE year >= 2022
