"""Preparing a text corpus for language-model training: filtering, deduplication, labelling, mixing and packing."""
