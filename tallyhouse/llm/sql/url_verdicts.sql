WITH sites(site, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), words(word) AS (
    SELECT unnest(['casino', 'poker', 'bets', 'pills', 'adult', 'porn', 'xxx', 'spam', 'ads'])
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), judged AS (
    SELECT *,
           (SELECT max_by({rule: site || prefix, verdict: verdict}, length(site || prefix))
            FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS longest,
           (SELECT max({size: length(word), word: word}) FROM words
            WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)).word AS word
    FROM addresses
)
SELECT page_id, host, path, longest.rule AS rule,
       coalesce(longest.verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
       if(longest IS NULL, '^' || word || '^', NULL) AS pattern
FROM judged
