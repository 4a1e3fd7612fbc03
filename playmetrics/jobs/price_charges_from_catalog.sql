-- Tagged charges priced from the item list (USD x 23000), unknown items 0.
WITH t AS (SELECT regexp_extract(path, '/([^/]+)/tagged/(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS game_code, string_split(line, '|') AS f
      FROM raw_lines WHERE regexp_matches(path, '/([^/]+)/tagged/(\d{4}-\d{2}-\d{2})/[^/]*$')),
p AS (SELECT DISTINCT game_code, item_id, price, currency FROM item_prices)
SELECT t.game_code, f[9] AS trans_id, f[11] AS item_id,
       COALESCE(p.price * CASE WHEN p.currency = 'USD' THEN 23000 ELSE 1 END, 0) AS price_gross,
       TRY_CAST(f[10] AS DOUBLE) * 100 AS logged_gross
FROM t LEFT JOIN p ON p.game_code = t.game_code AND p.item_id = f[11]
WHERE f[1] = 'CHARGE' AND len(f) >= 11
