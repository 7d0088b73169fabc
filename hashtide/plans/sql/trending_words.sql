-- Every 10 s, the ten most frequent words of the last 30 s of socket lines.
WITH toks AS (SELECT epoch_us(arrived_at) // 10000000 AS pane, unnest(string_split(value, ' ')) AS token FROM socket_lines),
counts AS (SELECT (pane + i) * 10 AS end_s, token, count(*) AS n FROM toks, (VALUES (1), (2), (3)) v(i) GROUP BY 1, 2)
SELECT to_timestamp(end_s - 30) AS window_start, to_timestamp(end_s) AS window_end, token AS word, n AS word_count,
       row_number() OVER (PARTITION BY end_s ORDER BY n DESC, token) AS rank
FROM counts QUALIFY rank <= 10
