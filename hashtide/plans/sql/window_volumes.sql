-- Lines, tokens, hashtag occurrences and empty tokens per sliding window of socket lines.
WITH measured AS (
  SELECT epoch_us(arrived_at) // 10000000 AS pane, len(string_split(value, ' ')) AS n_tokens,
         len(list_filter(string_split(value, ' '), lambda t: contains(t, '#'))) AS n_hashtags,
         len(list_filter(string_split(value, ' '), lambda t: t = '')) AS n_empty
  FROM socket_lines)
SELECT to_timestamp((pane + i) * 10 - 30) AS window_start, to_timestamp((pane + i) * 10) AS window_end, count(*) AS lines,
       sum(n_tokens)::BIGINT AS tokens, sum(n_hashtags)::BIGINT AS hashtags, sum(n_empty)::BIGINT AS empty_tokens
FROM measured, (VALUES (1), (2), (3)) v(i) GROUP BY pane + i
