-- Word counts within each 2 s batch of the posts topic.
WITH toks AS (SELECT epoch_us(msg_ts) // 2000000 AS b, unnest(string_split(try(decode(msg_value)), ' ')) AS token
              FROM kafka_messages WHERE topic = 'feed.posts')
SELECT to_timestamp(b * 2) AS batch_start, to_timestamp(b * 2 + 2) AS batch_end, token AS word, count(*) AS word_count
FROM toks GROUP BY b, token
