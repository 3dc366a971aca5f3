"""Column expressions: row-wise sensor statistics, recoding and column selection."""
