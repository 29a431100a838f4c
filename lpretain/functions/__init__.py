"""Column-level helpers shared by the jobs: number parsing, hex words,
exact wide-integer arithmetic, skew-safe running totals and statistics."""
