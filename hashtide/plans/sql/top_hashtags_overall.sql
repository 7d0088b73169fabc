-- The ten most frequent hashtags across all posts.
WITH lines AS (SELECT unnest(regexp_split_to_array(regexp_replace(text, '\r$', ''), '\r\n|\r|\n')) AS line FROM posts),
toks AS (SELECT unnest(string_split(line, ' ')) AS token FROM lines),
counts AS (SELECT token, count(*) AS n FROM toks WHERE contains(token, '#') GROUP BY token)
SELECT token AS hashtag, n AS hashtag_count, row_number() OVER (ORDER BY n DESC, token) AS rank FROM counts QUALIFY rank <= 10
