-- Distinct media source names with their lookup group.
WITH ms AS (SELECT DISTINCT media_source FROM install_events),
ml AS (SELECT media_source AS k, MIN(source) AS source FROM media_lookup GROUP BY ALL)
SELECT ms.media_source, COALESCE(ml.source, 'others') AS source
FROM ms LEFT JOIN ml ON ml.k = replace(lower(ms.media_source), ' ', '')
