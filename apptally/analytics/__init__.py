"""Reports, audits and models over the daily table and the page archive."""
