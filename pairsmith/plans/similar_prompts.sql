WITH v AS (SELECT prompt_id, embedding FROM prompt_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x))) AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))),
s AS (SELECT p.probe_id, v.prompt_id,
    list_reduce(list_transform(list_zip(p.embedding, v.embedding), lambda z: z[1]::DOUBLE * z[2]::DOUBLE), lambda a, b: a + b)
    / sqrt(list_reduce(list_transform(p.embedding, lambda x: x::DOUBLE * x::DOUBLE), lambda a, b: a + b))
    / sqrt(list_reduce(list_transform(v.embedding, lambda x: x::DOUBLE * x::DOUBLE), lambda a, b: a + b)) AS score FROM probes p, v)
SELECT probe_id, rank::INTEGER AS rank, prompt_id, score FROM (SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY score DESC, prompt_id) AS rank FROM s) WHERE rank <= 10
