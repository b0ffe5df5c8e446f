"""Input and attribution audits for missing, duplicate, dropped and conflicting records."""
