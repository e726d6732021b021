"""Column expressions: validation rules, field functions, and string and timestamp parsing."""
