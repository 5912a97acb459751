"""Column expressions: UTC dates, exact monetary arithmetic, strict JSON, identifier tokens and salted hashes."""
