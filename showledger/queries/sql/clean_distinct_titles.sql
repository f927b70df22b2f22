SELECT *, count(*) AS copies FROM clean_titles GROUP BY ALL
