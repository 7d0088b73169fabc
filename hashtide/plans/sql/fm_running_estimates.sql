-- Flajolet-Martin estimate of distinct hashtags since the start, after each sliding window.
WITH toks AS (SELECT epoch_us(arrived_at) // 10000000 AS pane, unnest(string_split(value, ' ')) AS token FROM socket_lines),
tags AS (SELECT DISTINCT (pane + i) * 10 AS end_s, token FROM toks, (VALUES (1), (2), (3)) v(i) WHERE contains(token, '#')),
hashed AS (SELECT end_s, ('0x' || substr(md5(token), 1, 8))::BIGINT AS h FROM tags),
per_window AS (SELECT end_s, max(CASE WHEN h = 0 THEN 32 ELSE bit_count(~h & (h - 1)) END) AS r FROM hashed GROUP BY end_s)
SELECT to_timestamp(end_s) AS window_end, (1::BIGINT << max(r) OVER (ORDER BY end_s ROWS UNBOUNDED PRECEDING)) AS fm_running
FROM per_window
