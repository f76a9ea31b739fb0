SELECT month::INTEGER AS sale_month,
    ['Winter', 'Spring', 'Summer', 'Fall'][month % 12 // 3 + 1] AS sale_season
FROM range(1, 13) AS t(month)
