-- After every 10 s step (first to last step holding a line), the ten hashtags with the highest totals so far.
WITH toks AS (SELECT epoch_us(arrived_at) // 10000000 AS pane, unnest(string_split(value, ' ')) AS token FROM socket_lines),
bounds AS (SELECT min(epoch_us(arrived_at) // 10000000) + 1 AS lo, max(epoch_us(arrived_at) // 10000000) + 1 AS hi FROM socket_lines),
steps AS (SELECT unnest(range(lo, hi + 1)) AS st FROM bounds),
pane_counts AS (SELECT pane + 1 AS st, token, count(*) AS n FROM toks WHERE contains(token, '#') GROUP BY 1, 2),
grid AS (SELECT s.st, c.token, sum(c.n)::BIGINT AS total FROM steps s JOIN pane_counts c ON c.st <= s.st GROUP BY 1, 2)
SELECT to_timestamp(st * 10) AS step_end, token AS hashtag, total,
       row_number() OVER (PARTITION BY st ORDER BY total DESC, token) AS rank
FROM grid QUALIFY rank <= 10
