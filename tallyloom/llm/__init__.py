"""Text preprocessing for language models: filtering, deduplication, decontamination, archiving and tokenization."""
