-- The ten most frequent hashtags of each event-time hour.
WITH lines AS (SELECT coalesce(created_at, received_at) AS ts,
                      unnest(regexp_split_to_array(regexp_replace(text, '\r$', ''), '\r\n|\r|\n')) AS line FROM posts),
toks AS (SELECT epoch_us(ts) // 3600000000 AS hour, unnest(string_split(line, ' ')) AS token FROM lines),
counts AS (SELECT hour, token, count(*) AS n FROM toks WHERE contains(token, '#') GROUP BY 1, 2)
SELECT to_timestamp(hour * 3600) AS hour_start, token AS hashtag, n AS hashtag_count,
       row_number() OVER (PARTITION BY hour ORDER BY n DESC, token) AS rank
FROM counts QUALIFY rank <= 10
