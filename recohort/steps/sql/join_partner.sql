SELECT partner_id, * EXCLUDE (partner_id) FROM users JOIN partners USING (partner_id)
