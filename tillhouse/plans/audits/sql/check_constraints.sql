WITH counted (table_name, checked_rows, results) AS (
    SELECT 'order_docs', count(*), [
        ('update_ts', 'not_null', count(*) - count(update_ts)),
        ('restaurant.id', 'not_null', count(*) - count(restaurant.id)),
        ('user.id', 'not_null', count(*) - count("user".id)),
        ('_id', 'unique', count(_id) - count(DISTINCT _id)),
        ('cost', 'non_negative', count(*) FILTER (cost < 0))]
    FROM order_docs
    UNION ALL
    SELECT 'outbox', count(*), [
        ('event_ts', 'not_null', count(*) - count(event_ts)),
        ('event_type', 'not_null', count(*) - count(event_type)),
        ('event_value', 'not_null', count(*) - count(event_value)),
        ('id', 'unique', count(id) - count(DISTINCT id))]
    FROM outbox
    UNION ALL
    SELECT 'bonus_users', count(*), [('order_user_id', 'unique', count(order_user_id) - count(DISTINCT order_user_id))]
    FROM bonus_users
    UNION ALL
    SELECT 'bonus_ranks', count(*), [
        ('name', 'not_null', count(*) - count(name)),
        ('bonus_percent', 'non_negative', count(*) FILTER (bonus_percent < 0)),
        ('min_payment_threshold', 'non_negative', count(*) FILTER (min_payment_threshold < 0))]
    FROM bonus_ranks
)
SELECT table_name, result[1] AS column_name, result[2] AS rule, checked_rows, result[3] AS violations
FROM (SELECT *, unnest(results) AS result FROM counted)
