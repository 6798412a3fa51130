"""Table schemas and I/O for Parquet directories, versioned tables, CSV files and feeds."""
