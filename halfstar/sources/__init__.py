"""I/O for Parquet tables, text exports, CSV, versioned outputs and scratch tables."""
