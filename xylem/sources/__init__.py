"""Sources and sinks: cell tables, XLSX files, staged CSV, Parquet copies."""
