-- Per sliding window of socket lines, the ten hashtags whose count grew most over the window 10 s earlier.
WITH toks AS (SELECT epoch_us(arrived_at) // 10000000 AS pane, unnest(string_split(value, ' ')) AS token FROM socket_lines),
counts AS (SELECT (pane + i) * 10 AS end_s, token, count(*) AS n FROM toks, (VALUES (1), (2), (3)) v(i)
           WHERE contains(token, '#') GROUP BY 1, 2),
joined AS (SELECT c.end_s, c.token, c.n, coalesce(p.n, 0) AS prev FROM counts c
           LEFT JOIN counts p ON p.end_s = c.end_s - 10 AND p.token = c.token)
SELECT to_timestamp(end_s - 30) AS window_start, to_timestamp(end_s) AS window_end, token AS hashtag, n AS hashtag_count,
       prev AS previous_count, n - prev AS growth,
       row_number() OVER (PARTITION BY end_s ORDER BY n - prev DESC, token) AS rank
FROM joined WHERE n - prev > 0 QUALIFY rank <= 10
