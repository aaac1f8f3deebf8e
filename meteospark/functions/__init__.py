"""Native column expressions (no Python UDFs). Each takes column names or SQL expression strings."""
