-- Lines read back from post texts written as newline-framed text (null texts are not written).
SELECT unnest(regexp_split_to_array(regexp_replace(text, '\r$', ''), '\r\n|\r|\n')) AS line FROM posts WHERE text IS NOT NULL
