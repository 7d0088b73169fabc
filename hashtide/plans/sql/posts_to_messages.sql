-- Keyless messages of the posts whose text is pure ASCII.
SELECT post_id, NULL::BLOB AS msg_key, encode(text) AS msg_value FROM posts WHERE text IS NOT NULL AND strlen(text) = length(text)
