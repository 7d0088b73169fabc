-- Sliding top-10 words of stored posts by event time.
WITH lines AS (SELECT coalesce(created_at, received_at) AS ts,
                      unnest(regexp_split_to_array(regexp_replace(text, '\r$', ''), '\r\n|\r|\n')) AS line FROM posts),
toks AS (SELECT epoch_us(ts) // 10000000 AS pane, unnest(string_split(line, ' ')) AS token FROM lines),
counts AS (SELECT (pane + i) * 10 AS end_s, token, count(*) AS n FROM toks, (VALUES (1), (2), (3)) v(i) GROUP BY 1, 2)
SELECT to_timestamp(end_s - 30) AS window_start, to_timestamp(end_s) AS window_end, token AS word, n AS word_count,
       row_number() OVER (PARTITION BY end_s ORDER BY n DESC, token) AS rank
FROM counts QUALIFY rank <= 10
