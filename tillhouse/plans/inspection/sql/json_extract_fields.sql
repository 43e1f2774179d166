-- uses: export_documents
SELECT line_id, coalesce(object_id, '') AS user_id, coalesce(doc ->> '$.login', '') AS login,
       coalesce(doc ->> '$.name', '') AS name
FROM export_documents WHERE collection_name = 'users' AND doc IS NOT NULL
