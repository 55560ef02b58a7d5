"""Text corpus preparation for language model training: deduplication, filtering and mixing."""
