-- uses: days_between, absence_buckets
SELECT days_between.*, bucket AS install_type
FROM days_between
LEFT JOIN absence_buckets ON days_away BETWEEN least_days AND most_days
