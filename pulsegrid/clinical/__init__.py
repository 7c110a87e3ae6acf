"""Clinical tables: cohort, hourly measures, panel and per-stay features."""
