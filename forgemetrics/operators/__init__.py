"""DataFrame-to-DataFrame operators: marts, serving queries, trends,
ingestion, merges, data quality and the star model."""
