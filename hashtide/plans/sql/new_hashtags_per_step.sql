-- Per 10 s step with a first appearance: hashtags seen for the first time and distinct hashtags so far.
WITH toks AS (SELECT arrived_at, unnest(string_split(value, ' ')) AS token FROM socket_lines),
firsts AS (SELECT token, min(epoch_us(arrived_at)) // 10000000 AS pane FROM toks WHERE contains(token, '#') GROUP BY token),
per_step AS (SELECT (pane + 1) * 10 AS end_s, count(*) AS new_hashtags FROM firsts GROUP BY pane)
SELECT to_timestamp(end_s) AS step_end, new_hashtags,
       sum(new_hashtags) OVER (ORDER BY end_s ROWS UNBOUNDED PRECEDING)::BIGINT AS distinct_so_far
FROM per_step
