-- uses: export_documents
WITH RECURSIVE nodes AS (
    SELECT line_id, collection_name, NULL::VARCHAR AS path, doc AS node FROM export_documents WHERE doc IS NOT NULL
    UNION ALL
    SELECT line_id, collection_name,
           if(json_type(node) = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, member.key)), member.value
    FROM nodes, json_each(node) AS member WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT collection_name, path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string' WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(json_type(node)), 'null') END AS json_type,
       count(*) AS value_count, count(DISTINCT line_id) AS line_count
FROM nodes WHERE path IS NOT NULL GROUP BY ALL
