-- Word counts of the whole posts topic ranked by the ranking statement: top 10 by count, then word.
WITH toks AS (SELECT unnest(string_split(try(decode(msg_value)), ' ')) AS token FROM kafka_messages WHERE topic = 'feed.posts')
SELECT token AS word, count(*) AS word_count FROM toks GROUP BY token ORDER BY word_count DESC, word LIMIT 10
