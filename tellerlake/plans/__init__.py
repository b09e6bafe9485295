"""Table builders, reports, audits, models and jobs."""
