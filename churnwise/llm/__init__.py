"""Operations on text corpora that are to become training data for language models."""
