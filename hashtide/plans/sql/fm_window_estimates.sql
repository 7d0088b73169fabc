-- Flajolet-Martin estimate of distinct hashtags per sliding window of socket lines.
WITH toks AS (SELECT epoch_us(arrived_at) // 10000000 AS pane, unnest(string_split(value, ' ')) AS token FROM socket_lines),
tags AS (SELECT DISTINCT (pane + i) * 10 AS end_s, token FROM toks, (VALUES (1), (2), (3)) v(i) WHERE contains(token, '#')),
hashed AS (SELECT end_s, ('0x' || substr(md5(token), 1, 8))::BIGINT AS h FROM tags)
SELECT to_timestamp(end_s - 30) AS window_start, to_timestamp(end_s) AS window_end,
       (1::BIGINT << max(CASE WHEN h = 0 THEN 32 ELSE bit_count(~h & (h - 1)) END)) AS fm_window
FROM hashed GROUP BY end_s
