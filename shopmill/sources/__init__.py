"""Data sources and sinks: input tables, the paginated API and output tables."""
