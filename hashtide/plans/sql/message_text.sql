-- Text of every message of the posts topic whose value is valid UTF-8.
SELECT topic, part_no, msg_offset, msg_ts, txt AS text
FROM (SELECT *, try(decode(msg_value)) AS txt FROM kafka_messages WHERE topic = 'feed.posts') WHERE txt IS NOT NULL
