-- Calendar weeks started by 2022-06-30.
SELECT DISTINCT year_week FROM date_dim WHERE date <= DATE '2022-06-30'
