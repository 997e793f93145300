"""Column expressions for timestamps, money, tiers, text, JSON and Avro."""
