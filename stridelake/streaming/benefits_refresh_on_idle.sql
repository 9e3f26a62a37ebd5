WITH merged AS MATERIALIZED {{activities_merge_changes}}
FROM (WITH activities AS (SELECT * FROM merged) SELECT * FROM {{benefits_snapshot}})
