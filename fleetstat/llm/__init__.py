"""Text-corpus operators: deduplication, filtering, tokenizing, packing and scoring."""
