"""Ready-to-run jobs over a folder of tables."""
