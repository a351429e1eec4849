"""Text-corpus preparation: cleaning, deduplicating, tokenising and formatting training data."""
