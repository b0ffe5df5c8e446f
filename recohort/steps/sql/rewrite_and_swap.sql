SELECT *, count(*) AS count FROM identities GROUP BY ALL
