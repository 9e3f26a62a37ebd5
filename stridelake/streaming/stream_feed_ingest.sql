SELECT * EXCLUDE (pos) FROM {{activity_ingest_by_row}}
