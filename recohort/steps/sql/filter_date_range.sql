SELECT * FROM users
WHERE install_datetime >= DATE '2021-01-01' AND install_datetime < DATE '2023-11-01'
