-- Posts whose text contains '#'.
SELECT * FROM posts WHERE contains(text, '#')
