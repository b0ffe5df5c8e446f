SELECT * EXCLUDE (retargeting_conversion_type, event_name), retargeting_conversion_type, event_name
FROM retargeting_conversions
WHERE retargeting_conversion_type = 'reattribution' AND event_name = 'install'
