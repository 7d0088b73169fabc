-- Messages (null values included) and tokens of valid UTF-8 values per 2 s batch of the posts topic.
SELECT to_timestamp((epoch_us(msg_ts) // 2000000) * 2) AS batch_start, count(*) AS messages,
       coalesce(sum(len(string_split(try(decode(msg_value)), ' '))), 0)::BIGINT AS tokens
FROM kafka_messages WHERE topic = 'feed.posts' GROUP BY epoch_us(msg_ts) // 2000000
