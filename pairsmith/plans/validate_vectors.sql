SELECT prompt_id, len(embedding)::INTEGER AS dims,
  CASE WHEN embedding IS NULL THEN 'null' WHEN len(embedding) <> 64 THEN 'wrong_dims'
       WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL)) THEN 'has_null'
       WHEN list_bool_or(list_transform(embedding, lambda x: isnan(x))) THEN 'nan'
       WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero' ELSE 'ok' END AS status,
  CASE WHEN embedding IS NOT NULL AND len(embedding) = 64 AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x)))
       THEN sqrt(list_reduce(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE), lambda a, b: a + b)) END AS norm FROM prompt_vectors
