SELECT * FROM observations WHERE year(date) >= 2010
