-- Stored parents written before one of their stored children.
SELECT p.key, p.z, p.stored_at, max(c.stored_at) AS newest_child, CAST(count(*) FILTER (WHERE c.stored_at > p.stored_at) AS INTEGER) AS n_newer
FROM tile_store p JOIN tile_store c ON c.z = p.z + 1 AND CAST(floor(c.x / 2) AS INTEGER) = p.x AND CAST(floor(c.y / 2) AS INTEGER) = p.y
GROUP BY p.key, p.z, p.stored_at
HAVING count(*) FILTER (WHERE c.stored_at > p.stored_at) > 0
