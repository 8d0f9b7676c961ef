"""The Parquet warehouse: table layout, ledger-driven staging, loads and report runs."""
