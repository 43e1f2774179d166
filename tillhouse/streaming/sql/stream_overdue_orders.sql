SELECT *, CASE WHEN finished_ts > first_ts + INTERVAL 2 HOURS THEN 'finished_late'
               WHEN finished_ts IS NULL AND (SELECT max(update_ts) FROM order_docs) > first_ts + INTERVAL 2 HOURS
               THEN 'unfinished' END AS alert
FROM (SELECT _id AS order_key, min(update_ts) AS first_ts,
             min(update_ts) FILTER (final_status IN ('CLOSED', 'CANCELLED')) AS finished_ts
      FROM order_docs GROUP BY _id)
WHERE alert IS NOT NULL
