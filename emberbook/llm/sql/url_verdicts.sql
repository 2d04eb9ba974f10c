-- The longest fitting rule of each page, and otherwise the list of blocked hosts.
WITH address AS (
  SELECT page_id,
    translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages
), rule(domain, prefix, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
)
SELECT page_id, host, path,
  arg_max(domain || prefix, length(domain || prefix)) AS rule,
  coalesce(
    arg_max(verdict, length(domain || prefix)),
    if(regexp_matches(host, '(^|\.)(ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)'
      || '\.example\.(com|net|org)$'), 'block', 'allow')) AS verdict
FROM address
LEFT JOIN rule ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
