-- Every 10 s, the ten most frequent hashtags of the last 30 s of socket lines.
WITH tokens AS (
  SELECT arrived_at, unnest(string_split(value, ' ')) AS token FROM socket_lines
),
tagged AS (
  SELECT epoch_us(arrived_at) // 10000000 AS pane, token FROM tokens WHERE contains(token, '#')
),
counts AS (
  SELECT (pane + i) * 10 AS end_s, token AS hashtag, count(*) AS hashtag_count
  FROM tagged, (VALUES (1), (2), (3)) v(i)
  GROUP BY 1, 2
)
SELECT to_timestamp(end_s - 30) AS window_start, to_timestamp(end_s) AS window_end, hashtag, hashtag_count,
       row_number() OVER (PARTITION BY end_s ORDER BY hashtag_count DESC, hashtag) AS rank
FROM counts
QUALIFY rank <= 10
