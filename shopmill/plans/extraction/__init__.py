"""Extract flattened raw snapshots from paginated API responses and audit the extraction."""
