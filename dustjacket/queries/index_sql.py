"""DuckDB SQL for collection setup. Training and approximate search have no SQL equivalent."""

from dustjacket.queries.shared_sql import VALID_COVERS

SETUP_VECTOR_COLLECTION = f"""
WITH {VALID_COVERS}
SELECT *, (SELECT count(*) FROM covers WHERE length(title) <= 500) AS rows_dropped,
    0::BIGINT AS rows_now
FROM (VALUES
    ('id', 'bigint', NULL, true, NULL, NULL),
    ('title', 'string', 500, false, NULL, NULL),
    ('image_embedding', 'array<float>', 512, false, 'L2', 768)
) AS fields(field_name, field_type, size_limit, auto_key, index_metric, index_cells)"""
