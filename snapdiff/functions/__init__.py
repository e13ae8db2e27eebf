"""Column expressions: row fingerprints and name handling."""
