WITH RECURSIVE contacts AS (
    SELECT _id, 'login' AS kind, lower(trim(login, ' ')) AS value FROM user_docs
    UNION SELECT _id, 'phone', lower(trim(phone, ' ')) FROM user_docs
),
links AS (
    SELECT a._id AS one, b._id AS other FROM contacts AS a JOIN contacts AS b USING (kind, value)
    WHERE value <> '' AND (kind, value) <> ('phone', '+999000000000')
),
reachable AS (
    SELECT DISTINCT _id AS user_id, _id AS reached FROM user_docs
    UNION SELECT user_id, other FROM reachable JOIN links ON one = reached
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
