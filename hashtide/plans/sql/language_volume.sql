-- Post rows, tokens and hashtag occurrences per event-time minute and language.
WITH measured AS (
  SELECT epoch_us(coalesce(created_at, received_at)) // 60000000 AS minute, lang,
         flatten(list_transform(regexp_split_to_array(regexp_replace(text, '\r$', ''), '\r\n|\r|\n'), lambda l: string_split(l, ' '))) AS toks
  FROM posts)
SELECT to_timestamp(minute * 60) AS minute_start, lang, count(*) AS post_rows,
       coalesce(sum(len(toks)), 0)::BIGINT AS tokens,
       coalesce(sum(len(list_filter(toks, lambda t: contains(t, '#')))), 0)::BIGINT AS hashtags
FROM measured GROUP BY minute, lang
