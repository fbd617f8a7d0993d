"""The market store: Parquet tables with atomic commits, and the loaders that write to them."""
