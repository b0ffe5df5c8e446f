SELECT * FROM paid_reinstalls WHERE month BETWEEN DATE '2021-01-01' AND DATE '2023-09-01'
