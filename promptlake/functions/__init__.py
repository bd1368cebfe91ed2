"""Column-to-Column expressions: text rules, timestamps, vectors and hashing."""
