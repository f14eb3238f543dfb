SELECT
    date,
    day(date)::INT AS day,
    month(date)::INT AS month,
    quarter(date)::INT AS quarter,
    year(date)::INT AS year,
    monthname(date) AS month_name,
    dayname(date) AS dayName,
    (isodow(date) - 1)::INT AS dayOfWeek,
    strftime(date, '%d') AS dayOfMonth
FROM (SELECT date FROM calendar_days UNION SELECT order_date FROM order_dim)
