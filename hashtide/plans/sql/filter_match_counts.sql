-- Rows and distinct posts selected by each stored filter, zero counts included.
WITH pairs AS (
  SELECT f.filter_id, f.match_all, p.post_id,
         (f.langs IS NULL OR coalesce(list_contains(f.langs, p.lang), false)) AS lang_ok,
         (f.west IS NOT NULL) AS has_box,
         coalesce(p.lon BETWEEN f.west AND f.east AND p.lat BETWEEN f.south AND f.north, false) AS box_ok,
         (f.track IS NOT NULL AND len(f.track) > 0) AS has_terms,
         coalesce(len(list_filter(f.track, lambda t: contains(p.text, t))) > 0, false) AS terms_ok
  FROM posts p CROSS JOIN feed_filters f),
matched AS (SELECT filter_id, post_id FROM pairs
  WHERE lang_ok AND CASE WHEN match_all THEN (NOT has_box OR box_ok) AND (NOT has_terms OR terms_ok)
                         WHEN has_box OR has_terms THEN (has_box AND box_ok) OR (has_terms AND terms_ok)
                         ELSE true END)
SELECT f.filter_id, f.name, count(m.post_id) AS matched_rows, count(DISTINCT m.post_id) AS matched_posts
FROM feed_filters f LEFT JOIN matched m USING (filter_id) GROUP BY f.filter_id, f.name
