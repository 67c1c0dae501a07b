"""End-to-end jobs over lake storage: landing, refining, building, backfills, refreshes."""
