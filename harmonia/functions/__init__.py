"""Column expressions for cleaning and normalizing values (all native Spark expressions)."""
