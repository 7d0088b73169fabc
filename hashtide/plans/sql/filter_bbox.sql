-- Posts whose point lies in the box west -130, south -20, east 100, north 50, inclusive.
SELECT * FROM posts WHERE lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50
