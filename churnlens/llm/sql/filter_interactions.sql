WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
flags AS (
    SELECT t.part,
           len(words) < 200 AS a,
           100 * len(list_distinct(words)) < 50 * len(words) AS b,
           100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text) AS c,
           regexp_matches(text, '[#$%&*|]') AS d,
           coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false) AS e,
           coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
    FROM texts t LEFT JOIN labels l USING (doc_id)),
fails AS (
    SELECT part, good, toxic,
           CASE WHEN a THEN 'A' ELSE '' END || CASE WHEN b THEN 'B' ELSE '' END || CASE WHEN c THEN 'C' ELSE '' END
           || CASE WHEN d THEN 'D' ELSE '' END || CASE WHEN e THEN 'E' ELSE '' END AS failed, count(*) AS n
    FROM flags GROUP BY ALL),
names(f) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
orders AS (
    SELECT v.f || w.f || x.f || y.f || z.f AS filter_order
    FROM names v, names w, names x, names y, names z
    WHERE len(list_distinct([v.f, w.f, x.f, y.f, z.f])) = 5),
steps AS (
    SELECT filter_order, step::INTEGER AS step, substr(filter_order, step::INTEGER, 1) AS f,
           '[' || left(filter_order, step - 1) || '_]' AS earlier
    FROM orders, range(1, 6) r(step)),
counted AS (
    SELECT part, filter_order, step, f,
           sum(CASE WHEN NOT regexp_matches(failed, earlier) AND NOT contains(failed, f) THEN n ELSE 0 END) AS kept,
           sum(CASE WHEN NOT regexp_matches(failed, earlier) AND contains(failed, f) THEN n ELSE 0 END) AS removed,
           sum(CASE WHEN regexp_matches(failed, earlier) AND contains(failed, f) THEN n ELSE 0 END) AS redundant,
           sum(CASE WHEN failed = f THEN n ELSE 0 END) AS unique_fails,
           sum(CASE WHEN NOT regexp_matches(failed, earlier) AND contains(failed, f) AND good THEN n ELSE 0 END) AS good_lost,
           sum(CASE WHEN NOT regexp_matches(failed, earlier) AND contains(failed, f) AND toxic THEN n ELSE 0 END) AS toxic_lost
    FROM fails, steps GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, f) AS shapley
FROM counted
