SELECT * FROM (
    VALUES ('30-59', 30, 59), ('60-89', 60, 89), ('90-179', 90, 179), ('180+', 180, 2147483647)
) AS buckets (bucket, least_days, most_days)
