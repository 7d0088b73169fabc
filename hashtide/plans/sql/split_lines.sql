-- Every line of every post text (one trailing CR dropped, split at CRLF, CR or LF), 1-based.
SELECT post_id, received_at, CAST(generate_subscripts(ls, 1) AS INTEGER) AS line_no, unnest(ls) AS line
FROM (SELECT post_id, received_at, regexp_split_to_array(regexp_replace(text, '\r$', ''), '\r\n|\r|\n') AS ls
      FROM posts WHERE text IS NOT NULL)
