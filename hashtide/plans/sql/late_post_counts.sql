-- Per 10 minutes of arrival: rows, undated rows, rows more than 10 minutes late, largest delay.
SELECT to_timestamp((epoch_us(received_at) // 600000000) * 600) AS bucket_start, count(*) AS post_rows,
       count(*) FILTER (WHERE created_at IS NULL) AS undated,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 600000000) AS late_rows,
       max((epoch_us(received_at) - epoch_us(created_at)) / 1e6)::DOUBLE AS max_delay_seconds
FROM posts GROUP BY epoch_us(received_at) // 600000000
