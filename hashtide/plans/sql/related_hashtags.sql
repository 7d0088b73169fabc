WITH lines AS (
  SELECT post_id, row_number() OVER () AS row_no, unnest(regexp_split_to_array(regexp_replace(text, '\r\z', ''), '\r\n|\r|\n')) AS line FROM posts
), held AS (
  SELECT DISTINCT post_id, row_no, token AS hashtag
  FROM (SELECT post_id, row_no, unnest(string_split(line, ' ')) AS token FROM lines) WHERE contains(token, '#')
), shared AS (
  SELECT a.hashtag, b.hashtag AS related, count(DISTINCT a.post_id) AS shared_posts
  FROM held a JOIN held b ON a.row_no = b.row_no AND a.hashtag <> b.hashtag GROUP BY 1, 2
), totals AS (
  SELECT hashtag, count(DISTINCT post_id) AS posts FROM held GROUP BY 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY shared_posts DESC, related) AS rank FROM shared
)
SELECT hashtag, related, shared_posts, shared_posts / posts AS share, rank FROM ranked JOIN totals USING (hashtag) WHERE rank <= 10
