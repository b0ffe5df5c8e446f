-- The channels that the report shows by name.
SELECT unnest([
    'googleadwords_int', 'vungle_int', 'applovin_int', 'unityads_int', 'ironsource_int',
    'Facebook Ads', 'liftoff_int', 'aura_int', 'moloco_int', 'digitalturbine_int', 'mistplay_int',
    'organic'
]) AS channel
