"""Column expressions: parsing, keys, codes and nested lookups, all JVM-side."""
