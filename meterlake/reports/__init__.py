"""Reports on clean trips. Each takes enriched trips from Silver or ``clean_trips(source)``."""
