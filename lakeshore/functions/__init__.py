"""Column expressions: dates and periods, base-id encoding, safe arithmetic, UTF-8 decoding."""
