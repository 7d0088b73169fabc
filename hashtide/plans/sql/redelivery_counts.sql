-- Per 10 minutes of arrival: rows, exact copies, redeliveries of earlier posts, and posts first seen.
WITH deliveries AS (SELECT post_id, received_at, count(*) AS n FROM posts GROUP BY post_id, received_at),
marked AS (SELECT *, received_at = min(received_at) OVER (PARTITION BY post_id) AS is_first FROM deliveries)
SELECT to_timestamp((epoch_us(received_at) // 600000000) * 600) AS bucket_start, sum(n)::BIGINT AS post_rows,
       (sum(n) - count(*))::BIGINT AS copies, count(*) FILTER (WHERE NOT is_first) AS redeliveries,
       count(*) FILTER (WHERE is_first) AS new_posts
FROM marked GROUP BY epoch_us(received_at) // 600000000
