"""Reading raw inputs and publishing outputs (CSV, Parquet, catalog tables, JDBC)."""
