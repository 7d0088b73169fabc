-- Sliding top-10 hashtags of socket lines with Flajolet-Martin estimates per window and since the start.
WITH toks AS (SELECT epoch_us(arrived_at) // 10000000 AS pane, unnest(string_split(value, ' ')) AS token FROM socket_lines),
counts AS (SELECT (pane + i) * 10 AS end_s, token, count(*) AS n FROM toks, (VALUES (1), (2), (3)) v(i)
           WHERE contains(token, '#') GROUP BY 1, 2),
hashed AS (SELECT *, ('0x' || substr(md5(token), 1, 8))::BIGINT AS h FROM counts),
ranked AS (SELECT *, CASE WHEN h = 0 THEN 32 ELSE bit_count(~h & (h - 1)) END AS r FROM hashed),
per_window AS (SELECT end_s, max(r) AS wr FROM ranked GROUP BY end_s),
running AS (SELECT end_s, wr, max(wr) OVER (ORDER BY end_s ROWS UNBOUNDED PRECEDING) AS rr FROM per_window),
top AS (SELECT end_s, token, n, row_number() OVER (PARTITION BY end_s ORDER BY n DESC, token) AS rank FROM counts QUALIFY rank <= 10)
SELECT to_timestamp(top.end_s - 30) AS window_start, to_timestamp(top.end_s) AS window_end, token AS hashtag, n AS hashtag_count, rank,
       (1::BIGINT << wr) AS fm_window, (1::BIGINT << rr) AS fm_running
FROM top JOIN running USING (end_s)
