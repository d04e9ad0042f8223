"""Jobs that clean, score, deduplicate, shard, tokenise and pack text corpora and embeddings."""
