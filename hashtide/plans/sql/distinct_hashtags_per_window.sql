-- Exact distinct hashtags and hashtag occurrences per sliding window of socket lines.
WITH toks AS (SELECT epoch_us(arrived_at) // 10000000 AS pane, unnest(string_split(value, ' ')) AS token FROM socket_lines),
tags AS (SELECT (pane + i) * 10 AS end_s, token FROM toks, (VALUES (1), (2), (3)) v(i) WHERE contains(token, '#'))
SELECT to_timestamp(end_s - 30) AS window_start, to_timestamp(end_s) AS window_end,
       count(DISTINCT token) AS distinct_hashtags, count(*) AS hashtag_occurrences
FROM tags GROUP BY end_s
