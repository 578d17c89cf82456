"""Column-expression helpers: pure functions from Columns to Columns (JSON-line
checks and typed getters, masks, code decoding, exact rounding, IPv4)."""
