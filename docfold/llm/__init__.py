"""Operators for preparing language-model training data: de-duplication, quality,
extraction, decontamination and mixing of text corpora."""
