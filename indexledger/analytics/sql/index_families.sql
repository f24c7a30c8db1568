WITH RECURSIVE links AS (
    SELECT index_a AS one, index_b AS other FROM overlapping
    UNION ALL
    SELECT index_b, index_a FROM overlapping
),
reached AS (
    SELECT index_code, index_code AS kin FROM current_members
    UNION
    SELECT index_code, other FROM reached JOIN links ON one = kin
)
SELECT index_code, min(kin) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE one = index_code) AS link_count
FROM reached GROUP BY index_code
