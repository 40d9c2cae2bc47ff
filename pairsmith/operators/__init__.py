"""``DataFrame -> DataFrame`` steps that chain with ``DataFrame.transform``: line validation,
sanitizing, dedup, provenance, record assembly, the model runner, shards, the corpus map, and plan
helpers that keep costly columns to one evaluation per row."""
