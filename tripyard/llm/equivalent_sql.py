"""Reference DuckDB SQL for the corpus queries that can be expressed in SQL."""

URL_VERDICTS = """
    WITH rules (verdict, name, start) AS (
        VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
            ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
    ),
    urls AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, name || start AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN LATERAL (
        FROM rules WHERE ends_with('.' || host, '.' || name) AND starts_with(path, start)
        ORDER BY length(name || start) DESC LIMIT 1
    ) ON true
"""
