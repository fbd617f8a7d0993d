"""Column expressions: text cleaning, strict parsing, prices and the trading calendar."""
