-- Occurrences of every hashtag over all socket lines.
SELECT token AS hashtag, count(*) AS total
FROM (SELECT unnest(string_split(value, ' ')) AS token FROM socket_lines) WHERE contains(token, '#') GROUP BY token
