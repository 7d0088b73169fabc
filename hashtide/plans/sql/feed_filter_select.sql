-- Posts in English AND (in the default box OR mentioning '#').
SELECT * FROM posts WHERE lang = 'en' AND ((lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50) OR contains(text, '#'))
