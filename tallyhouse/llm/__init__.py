"""Operators that prepare a training corpus: deduplication, filtering, mixing,
sharding, packing and search over documents and embeddings."""
