SELECT * FROM ${ranked_daily_groups} WHERE place <= 100000
