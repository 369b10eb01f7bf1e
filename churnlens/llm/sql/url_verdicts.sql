WITH rules(host, path, verdict) AS (VALUES {rules}),
parts AS (
    SELECT page_id, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
    FROM pages),
urls AS (
    SELECT page_id,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts)
SELECT page_id, host, path,
       (SELECT r.host || r.path FROM rules r
        WHERE (urls.host = r.host OR ends_with(urls.host, '.' || r.host)) AND starts_with(urls.path, r.path)
        ORDER BY length(r.host || r.path) DESC LIMIT 1) AS rule,
       coalesce((SELECT r.verdict FROM rules r
        WHERE (urls.host = r.host OR ends_with(urls.host, '.' || r.host)) AND starts_with(urls.path, r.path)
        ORDER BY length(r.host || r.path) DESC LIMIT 1), 'allow') AS verdict
FROM urls
