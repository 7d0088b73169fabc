-- Event-time sliding top-10 hashtags of posts that arrived within 10 minutes of their event time (either way).
WITH kept AS (SELECT *, coalesce(created_at, received_at) AS ts FROM posts
              WHERE abs(epoch_us(received_at) - epoch_us(coalesce(created_at, received_at))) <= 600000000),
lines AS (SELECT ts, unnest(regexp_split_to_array(regexp_replace(text, '\r$', ''), '\r\n|\r|\n')) AS line FROM kept),
toks AS (SELECT epoch_us(ts) // 10000000 AS pane, unnest(string_split(line, ' ')) AS token FROM lines),
counts AS (SELECT (pane + i) * 10 AS end_s, token, count(*) AS n FROM toks, (VALUES (1), (2), (3)) v(i)
           WHERE contains(token, '#') GROUP BY 1, 2)
SELECT to_timestamp(end_s - 30) AS window_start, to_timestamp(end_s) AS window_end, token AS hashtag, n AS hashtag_count,
       row_number() OVER (PARTITION BY end_s ORDER BY n DESC, token) AS rank
FROM counts QUALIFY rank <= 10
