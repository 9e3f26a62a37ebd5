"""Output sinks: Parquet tables, the SQL catalog and the chat service."""
