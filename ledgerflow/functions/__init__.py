"""Column functions: JSON, calendar, money and key expressions (all JVM-side)."""
