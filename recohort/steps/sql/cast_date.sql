SELECT *, CAST(created AS DATE) AS purchase_date FROM purchases
