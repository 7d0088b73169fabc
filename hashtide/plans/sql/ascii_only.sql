-- Posts whose whole text is ASCII (byte length equals character count).
SELECT * FROM posts WHERE text IS NOT NULL AND strlen(text) = length(text)
