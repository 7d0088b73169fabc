-- Sliding 30 s, every 10 s, top-10 words of the posts topic.
WITH toks AS (SELECT epoch_us(msg_ts) // 10000000 AS pane, unnest(string_split(try(decode(msg_value)), ' ')) AS token
              FROM kafka_messages WHERE topic = 'feed.posts'),
counts AS (SELECT (pane + i) * 10 AS end_s, token, count(*) AS n FROM toks, (VALUES (1), (2), (3)) v(i) GROUP BY 1, 2)
SELECT to_timestamp(end_s - 30) AS window_start, to_timestamp(end_s) AS window_end, token AS word, n AS word_count,
       row_number() OVER (PARTITION BY end_s ORDER BY n DESC, token) AS rank
FROM counts QUALIFY rank <= 10
