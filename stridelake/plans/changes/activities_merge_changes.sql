WITH deciding AS MATERIALIZED {{deciding_mutations}}
SELECT * FROM activities ANTI JOIN deciding USING (id)
UNION ALL
SELECT * EXCLUDE (deleted, ts_ms) FROM deciding WHERE NOT deleted
