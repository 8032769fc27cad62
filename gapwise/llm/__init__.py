"""Corpus preparation for language-model training: cleaning, de-duplication, screening and packing of documents."""
