-- Occurrences of every word over all socket lines.
SELECT token AS word, count(*) AS total FROM (SELECT unnest(string_split(value, ' ')) AS token FROM socket_lines) GROUP BY token
