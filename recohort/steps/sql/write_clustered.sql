SELECT * FROM hidden_reinstalls
