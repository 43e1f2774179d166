WITH parsed AS (SELECT *, try_cast(json_text AS JSON) AS value FROM doc_export)
SELECT line_id, collection_name,
       CASE WHEN json_type(value) = 'OBJECT' THEN value END AS doc,
       CASE WHEN json_type(doc, '/_id/$oid') = 'VARCHAR' THEN doc ->> '/_id/$oid' END AS object_id,
       try_cast(regexp_extract(doc ->> '/update_ts/$date',
                               '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)Z$', 1) AS TIMESTAMP) AS update_ts
FROM parsed
