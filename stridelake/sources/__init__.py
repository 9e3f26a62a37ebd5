"""Data sources: Parquet exports, spreadsheets, databases, the change log and web services."""
