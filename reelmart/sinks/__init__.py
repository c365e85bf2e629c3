"""Writers: Parquet tables, the dated raw zone, JSON batch files and key lists."""
