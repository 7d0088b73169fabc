-- The ten most frequent words of each 2 s batch of the posts topic.
WITH toks AS (SELECT epoch_us(msg_ts) // 2000000 AS b, unnest(string_split(try(decode(msg_value)), ' ')) AS token
              FROM kafka_messages WHERE topic = 'feed.posts'),
counts AS (SELECT b, token, count(*) AS n FROM toks GROUP BY b, token)
SELECT to_timestamp(b * 2) AS batch_start, to_timestamp(b * 2 + 2) AS batch_end, token AS word, n AS word_count,
       row_number() OVER (PARTITION BY b ORDER BY n DESC, token) AS rank
FROM counts QUALIFY rank <= 10
