WITH per_sport AS (
    SELECT id_employee, id_sport, count(*) AS sessions FROM activities WHERE id_sport IS NOT NULL GROUP BY ALL
)
SELECT id_employee,
       e.id_sport AS declared_sport,
       coalesce(sum(sessions), 0)::BIGINT AS activity_count,
       first(p.id_sport ORDER BY sessions DESC, p.id_sport) AS practised_sport,
       CASE WHEN e.id_sport > 0 THEN sum(if(p.id_sport = e.id_sport, sessions, 0)) / sum(sessions) END AS declared_share
FROM employees e
LEFT JOIN per_sport p USING (id_employee)
GROUP BY id_employee, e.id_sport
