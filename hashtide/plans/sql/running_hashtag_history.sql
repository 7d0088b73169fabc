-- Per 10 s step and hashtag of that step: its count in the step and its running total.
WITH toks AS (SELECT epoch_us(arrived_at) // 10000000 AS pane, unnest(string_split(value, ' ')) AS token FROM socket_lines),
steps AS (SELECT (pane + 1) * 10 AS end_s, token, count(*) AS step_count FROM toks WHERE contains(token, '#') GROUP BY 1, 2)
SELECT to_timestamp(end_s) AS step_end, token AS hashtag, step_count,
       sum(step_count) OVER (PARTITION BY token ORDER BY end_s ROWS UNBOUNDED PRECEDING)::BIGINT AS total
FROM steps
