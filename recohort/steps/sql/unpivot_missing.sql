-- uses: planned_slices, normal_reinstalls
SELECT * FROM planned_slices SEMI JOIN normal_reinstalls USING (install_date)
EXCEPT
SELECT app_short, install_date FROM normal_reinstalls
