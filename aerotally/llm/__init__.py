"""Text preprocessing for language model training: filtering, deduplication, formatting, tokenization and sharding."""
