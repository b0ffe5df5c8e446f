SELECT DISTINCT * FROM reengagements_direct
