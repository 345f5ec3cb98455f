"""Column expressions: time arithmetic, payload parsing, sharding and event predicates."""
