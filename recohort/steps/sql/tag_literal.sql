SELECT *, 'hidden' AS reinstall_type FROM hidden_reinstalls
UNION ALL SELECT *, 're-engagement' FROM reengagements_attributed
UNION ALL SELECT *, 're-engagement' FROM reengagements_direct
