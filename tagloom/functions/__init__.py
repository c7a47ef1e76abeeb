"""Column expressions: text cleaning and tokenising, metadata features, record flattening.
All of them are native Spark expressions that run inside whole-stage code generation."""
