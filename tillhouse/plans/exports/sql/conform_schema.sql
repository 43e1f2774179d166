-- uses: export_documents
WITH typed AS (
    SELECT line_id, doc, object_id AS order_key, update_ts,
           CASE WHEN json_type(doc, '/restaurant/id/$oid') = 'VARCHAR' THEN doc ->> '/restaurant/id/$oid' END AS restaurant_id,
           CASE WHEN json_type(doc, '/user/id/$oid') = 'VARCHAR' THEN doc ->> '/user/id/$oid' END AS user_id,
           try_cast(coalesce(doc ->> '$.cost', '0') AS DECIMAL(19, 5)) AS cost,
           coalesce(doc ->> '$.final_status', '') AS final_status
    FROM export_documents WHERE collection_name = 'orders'
),
judged AS (
    SELECT line_id, CASE WHEN doc IS NULL THEN 'malformed' WHEN order_key IS NULL THEN 'bad_id'
                         WHEN update_ts IS NULL THEN 'bad_update_ts' WHEN restaurant_id IS NULL THEN 'no_restaurant'
                         WHEN user_id IS NULL THEN 'no_user' WHEN cost IS NULL THEN 'bad_cost' END AS problem
    FROM typed
)
SELECT judged.*, typed.* EXCLUDE (line_id, doc)
FROM judged LEFT JOIN typed ON typed.line_id = if(problem IS NULL, judged.line_id, NULL)
