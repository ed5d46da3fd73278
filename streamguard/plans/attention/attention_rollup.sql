SELECT ['product_hour', 'product', 'hour', 'total'][grouping(product_id, hour_start) + 1] AS grain,
    product_id, hour_start, count(*) AS records, sum(views) AS views, sum(stay) AS stay,
    sum(collected) AS collected, sum(bought) AS bought, sum(score) AS sum_score,
    avg((bought > 0)::INTEGER) AS buy_share, count(DISTINCT sender) AS senders
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start FROM records)
GROUP BY CUBE (product_id, hour_start)
HAVING count(*) > 0
