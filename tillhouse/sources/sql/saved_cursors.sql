SELECT workflow_key,
       coalesce(CASE WHEN json_type(saved, '$.last_loaded_id') IN ('BIGINT', 'UBIGINT')
                     THEN try_cast(saved ->> 'last_loaded_id' AS BIGINT) END, -1) AS cursor_id,
       coalesce(try_cast(saved ->> 'last_loaded_ts' AS TIMESTAMP), TIMESTAMP '2022-01-01') AS cursor_ts
FROM (VALUES ('bonus_ranks'), ('outbox'), ('product_sales'), ('restaurant_docs'), ('user_docs'), ('order_docs'))
     AS loads (workflow_key)
LEFT JOIN (SELECT workflow_key, try_cast(workflow_settings AS JSON) AS saved FROM wf_settings) USING (workflow_key)
