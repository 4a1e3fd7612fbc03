-- Referrers decoded into media source, campaign and channel (last matching pair wins).
WITH e AS (SELECT game_code, tracker_id, row_number() OVER () AS pk, url_decode(referrer) AS r
           FROM install_events WHERE referrer IS NOT NULL),
kv AS (SELECT pk, ord, split_part(p, '=', 1) AS k, substr(p, strpos(p, '=') + 1) AS v
       FROM (SELECT pk, unnest(string_split(r, '&')) AS p, generate_subscripts(string_split(r, '&'), 1) AS ord FROM e)
       WHERE strpos(p, '=') > 0 AND substr(p, strpos(p, '=') + 1) <> '')
SELECT e.game_code, e.tracker_id,
  COALESCE((SELECT arg_max(v, ord) FROM kv WHERE kv.pk = e.pk AND (k = 'pid' OR (k = 'utm_medium' AND strpos(v, '(not') = 0))), 'others') AS source,
  COALESCE((SELECT arg_max(v, ord) FROM kv WHERE kv.pk = e.pk AND k = 'c'), 'others') AS campaign,
  COALESCE((SELECT arg_max(v, ord) FROM kv WHERE kv.pk = e.pk AND k = 'utm_source'), 'organic') AS channel
FROM e
