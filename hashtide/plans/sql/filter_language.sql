-- Posts written in English.
SELECT * FROM posts WHERE lang = 'en'
