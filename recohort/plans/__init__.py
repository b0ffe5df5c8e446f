"""Attribution rules as DataFrame transformations, from raw feeds to the cohort report."""
