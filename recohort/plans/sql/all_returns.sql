-- uses: normal_reinstalls, lost_reinstalls
SELECT 'normal' AS reinstall_type, 1 AS precedence, * FROM normal_reinstalls
UNION ALL SELECT 'hidden', 2, * FROM hidden_reinstalls
UNION ALL SELECT 'lost', 3, * FROM lost_reinstalls
UNION ALL SELECT 're-engagement', 4, * FROM reengagements_attributed
UNION ALL SELECT 're-engagement', 4, * FROM reengagements_direct
