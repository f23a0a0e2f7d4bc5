WITH {{silver}}
SELECT
    day_of_week_index,
    day_of_week_name,
    count(*) FILTER (hour(created_at) = 0) AS h00,
    count(*) FILTER (hour(created_at) = 1) AS h01,
    count(*) FILTER (hour(created_at) = 2) AS h02,
    count(*) FILTER (hour(created_at) = 3) AS h03,
    count(*) FILTER (hour(created_at) = 4) AS h04,
    count(*) FILTER (hour(created_at) = 5) AS h05,
    count(*) FILTER (hour(created_at) = 6) AS h06,
    count(*) FILTER (hour(created_at) = 7) AS h07,
    count(*) FILTER (hour(created_at) = 8) AS h08,
    count(*) FILTER (hour(created_at) = 9) AS h09,
    count(*) FILTER (hour(created_at) = 10) AS h10,
    count(*) FILTER (hour(created_at) = 11) AS h11,
    count(*) FILTER (hour(created_at) = 12) AS h12,
    count(*) FILTER (hour(created_at) = 13) AS h13,
    count(*) FILTER (hour(created_at) = 14) AS h14,
    count(*) FILTER (hour(created_at) = 15) AS h15,
    count(*) FILTER (hour(created_at) = 16) AS h16,
    count(*) FILTER (hour(created_at) = 17) AS h17,
    count(*) FILTER (hour(created_at) = 18) AS h18,
    count(*) FILTER (hour(created_at) = 19) AS h19,
    count(*) FILTER (hour(created_at) = 20) AS h20,
    count(*) FILTER (hour(created_at) = 21) AS h21,
    count(*) FILTER (hour(created_at) = 22) AS h22,
    count(*) FILTER (hour(created_at) = 23) AS h23
FROM (VALUES (1, 'Sun'), (2, 'Mon'), (3, 'Tue'), (4, 'Wed'), (5, 'Thu'), (6, 'Fri'), (7, 'Sat'))
    weekdays(day_of_week_index, day_of_week_name)
LEFT JOIN (FROM silver WHERE created_at > TIMESTAMP '1970-01-01') ON day_of_week_index = dayofweek(created_at) + 1
GROUP BY day_of_week_index, day_of_week_name
