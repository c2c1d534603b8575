"""Jobs: operators composed into the archive, live, silver, gold and report runs."""
