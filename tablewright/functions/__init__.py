"""Column expressions: T-SQL semantics, text and collation, seeded values, documents."""
