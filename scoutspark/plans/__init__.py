"""End-to-end pipelines: the curated players table and the scouting
selection, the classified market and its benchmark, and the report sets."""
