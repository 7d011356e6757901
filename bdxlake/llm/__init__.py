"""Preparing text for language-model training: filter, de-duplicate, mix, encode, archive and search corpora."""
