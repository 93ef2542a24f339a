SELECT *, date::VARCHAR AS date_str, monthname(date) AS month_name, format('Q{} {}', quarter, year) AS quarter_label
FROM dim_date
