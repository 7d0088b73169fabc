-- Hash (first 32 bits of MD5) and trailing-zero rank of every distinct hashtag of the socket lines.
WITH tags AS (SELECT DISTINCT token FROM (SELECT unnest(string_split(value, ' ')) AS token FROM socket_lines) WHERE contains(token, '#')),
hashed AS (SELECT token, ('0x' || substr(md5(token), 1, 8))::BIGINT AS h FROM tags)
SELECT token AS hashtag, h, CAST(CASE WHEN h = 0 THEN 32 ELSE bit_count(~h & (h - 1)) END AS INTEGER) AS fm_rank FROM hashed
