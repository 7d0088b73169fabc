-- Per stored filter, sliding top-10 hashtags of the posts it selects, by event time.
WITH pairs AS (
  SELECT f.filter_id, f.match_all, p.*,
         (f.langs IS NULL OR coalesce(list_contains(f.langs, p.lang), false)) AS lang_ok,
         (f.west IS NOT NULL) AS has_box,
         coalesce(p.lon BETWEEN f.west AND f.east AND p.lat BETWEEN f.south AND f.north, false) AS box_ok,
         (f.track IS NOT NULL AND len(f.track) > 0) AS has_terms,
         coalesce(len(list_filter(f.track, lambda t: contains(p.text, t))) > 0, false) AS terms_ok
  FROM posts p CROSS JOIN feed_filters f),
matched AS (SELECT * FROM pairs
  WHERE lang_ok AND CASE WHEN match_all THEN (NOT has_box OR box_ok) AND (NOT has_terms OR terms_ok)
                         WHEN has_box OR has_terms THEN (has_box AND box_ok) OR (has_terms AND terms_ok)
                         ELSE true END),
lines AS (SELECT filter_id, coalesce(created_at, received_at) AS ts,
                 unnest(regexp_split_to_array(regexp_replace(text, '\r$', ''), '\r\n|\r|\n')) AS line FROM matched),
toks AS (SELECT filter_id, epoch_us(ts) // 10000000 AS pane, unnest(string_split(line, ' ')) AS token FROM lines),
counts AS (SELECT filter_id, (pane + i) * 10 AS end_s, token, count(*) AS n FROM toks, (VALUES (1), (2), (3)) v(i)
           WHERE contains(token, '#') GROUP BY 1, 2, 3)
SELECT filter_id, to_timestamp(end_s - 30) AS window_start, to_timestamp(end_s) AS window_end, token AS hashtag, n AS hashtag_count,
       row_number() OVER (PARTITION BY filter_id, end_s ORDER BY n DESC, token) AS rank
FROM counts QUALIFY rank <= 10
