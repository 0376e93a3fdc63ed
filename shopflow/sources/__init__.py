"""Reading, laying out, ingesting and publishing tables."""
