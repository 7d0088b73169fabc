-- Sliding top-10 hashtags of stored posts per language (null is its own group), by event time.
WITH lines AS (SELECT lang, coalesce(created_at, received_at) AS ts,
                      unnest(regexp_split_to_array(regexp_replace(text, '\r$', ''), '\r\n|\r|\n')) AS line FROM posts),
toks AS (SELECT lang, epoch_us(ts) // 10000000 AS pane, unnest(string_split(line, ' ')) AS token FROM lines),
counts AS (SELECT lang, (pane + i) * 10 AS end_s, token, count(*) AS n FROM toks, (VALUES (1), (2), (3)) v(i)
           WHERE contains(token, '#') GROUP BY 1, 2, 3)
SELECT lang, to_timestamp(end_s - 30) AS window_start, to_timestamp(end_s) AS window_end, token AS hashtag, n AS hashtag_count,
       row_number() OVER (PARTITION BY lang, end_s ORDER BY n DESC, token) AS rank
FROM counts QUALIFY rank <= 10
