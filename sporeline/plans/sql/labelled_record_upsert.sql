WITH d AS (SELECT DISTINCT ON (id, updated_at) * FROM labelled_records),
v AS (SELECT id, count(DISTINCT updated_at) AS versions, max(updated_at) AS last FROM d GROUP BY id)
SELECT d.*, v.versions::BIGINT AS versions FROM d JOIN v ON d.id = v.id AND d.updated_at = v.last
