-- Occurrences of every hashtag in every 30 s window sliding by 10 s of arrival time.
WITH toks AS (SELECT epoch_us(arrived_at) // 10000000 AS pane, unnest(string_split(value, ' ')) AS token FROM socket_lines),
counts AS (SELECT (pane + i) * 10 AS end_s, token, count(*) AS n FROM toks, (VALUES (1), (2), (3)) v(i)
           WHERE contains(token, '#') GROUP BY 1, 2)
SELECT to_timestamp(end_s - 30) AS window_start, to_timestamp(end_s) AS window_end, token AS hashtag, n AS hashtag_count FROM counts
