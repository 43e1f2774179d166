-- uses: polled_states
SELECT feed, polled_ts::DATE AS poll_date, count(*) AS states, count(*) - count(lag) AS unstamped,
       count(*) FILTER (lag > 900) AS late,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag NULLS LAST)[(95 * count(lag) + 99) // 100] AS p95_lag,
       max(lag) AS max_lag
FROM (SELECT *, floor((epoch_us(polled_ts) - epoch_us(update_ts)) / 1e6)::BIGINT AS lag FROM polled_states)
GROUP BY feed, poll_date
