-- uses: lookup_project_id
SELECT * EXCLUDE (project_id, status) FROM lookup_project_id
