-- Flajolet-Martin estimate, exact distinct hashtags and occurrences per language over all posts.
WITH lines AS (SELECT lang, unnest(regexp_split_to_array(regexp_replace(text, '\r$', ''), '\r\n|\r|\n')) AS line FROM posts),
toks AS (SELECT lang, unnest(string_split(line, ' ')) AS token FROM lines),
tags AS (SELECT lang, token, count(*) AS n FROM toks WHERE contains(token, '#') GROUP BY 1, 2),
hashed AS (SELECT *, ('0x' || substr(md5(token), 1, 8))::BIGINT AS h FROM tags)
SELECT lang, (1::BIGINT << max(CASE WHEN h = 0 THEN 32 ELSE bit_count(~h & (h - 1)) END)) AS fm_estimate,
       count(*) AS distinct_hashtags, sum(n)::BIGINT AS hashtag_occurrences
FROM hashed GROUP BY lang
