SELECT unnest(generate_series(DATE '2021-01-01', DATE '2022-12-31', INTERVAL 1 DAY))::DATE AS date
