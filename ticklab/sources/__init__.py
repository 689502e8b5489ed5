"""Sources and sinks: Parquet warehouse tables, JDBC and keyed state tables."""
