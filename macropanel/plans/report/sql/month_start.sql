SELECT *, make_date(year(date), month(date), 1) AS month FROM observations
