-- Every space-separated token of every socket line, with its 1-based position.
SELECT arrived_at, CAST(generate_subscripts(toks, 1) AS INTEGER) AS token_no, unnest(toks) AS token
FROM (SELECT arrived_at, string_split(value, ' ') AS toks FROM socket_lines)
