"""Preparation of text corpora for language-model training: deduplication,
filtering, decontamination, formatting, archiving and packing of documents."""
