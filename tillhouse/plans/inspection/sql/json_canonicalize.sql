-- uses: current_user_docs
SELECT _id AS object_id,
       json_object('_id', _id, 'login', login, 'name', name, 'phone', phone,
                   'update_ts', strftime(update_ts, '%Y-%m-%d %H:%M:%S'))::VARCHAR AS object_value
FROM current_user_docs
