"""Column expressions: parsing, hashing, tokenizing. All are built from
Spark SQL functions so they run inside whole-stage code generation."""
