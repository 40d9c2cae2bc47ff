WITH points AS (
  SELECT v.prompt_id, p.source, greatest(-1, least(1, v.embedding[1]::DOUBLE)) AS x, greatest(-1, least(1, v.embedding[2]::DOUBLE)) AS y
  FROM prompt_vectors v LEFT JOIN prompts p ON v.prompt_id = p.prompt_id
  WHERE len(v.embedding) = 64 AND NOT list_bool_or(list_transform(v.embedding, lambda e: e IS NULL OR isnan(e))) AND list_bool_or(list_transform(v.embedding, lambda e: e <> 0))),
placed AS (
  SELECT zoom::INT AS zoom, least(floor((x + 1) / 2 * 2 ** zoom), 2 ** zoom - 1)::INT AS tile_x, least(floor((y + 1) / 2 * 2 ** zoom), 2 ** zoom - 1)::INT AS tile_y, source, prompt_id
  FROM points, range(9) z(zoom)),
counted AS (SELECT zoom, tile_x, tile_y, source, count(*) AS n, min(prompt_id) AS id FROM placed GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY zoom, tile_x, tile_y ORDER BY n DESC, source NULLS LAST) AS r FROM counted)
SELECT zoom, tile_x, tile_y, sum(n)::BIGINT AS prompts, max(source) FILTER (r = 1) AS top_source, max(n) FILTER (r = 1) AS top_prompts, min(id) AS example_id
FROM ranked GROUP BY zoom, tile_x, tile_y
