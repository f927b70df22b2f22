SELECT show_id, date_added, format_no, added_date, year_added, month(added_date)::INT AS month_added
FROM catalog_rows
