-- Every hashtag occurrence (token containing '#') of the socket lines.
SELECT arrived_at, token AS hashtag
FROM (SELECT arrived_at, unnest(string_split(value, ' ')) AS token FROM socket_lines)
WHERE contains(token, '#')
