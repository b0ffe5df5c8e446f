SELECT unnest(['g0_as', 'g0_gp', 'g1_as', 'g1_gp', 'g2_as', 'g2_gp', 'g3_as', 'g3_gp']) AS app_short
