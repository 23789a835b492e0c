WITH rules (host, path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, parsed.host, parsed.path,
    arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule
FROM parsed LEFT JOIN rules
    ON ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
GROUP BY ALL
