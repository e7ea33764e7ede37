"""Column expressions: label parsing, classification rules and safe arithmetic."""
