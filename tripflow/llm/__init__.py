"""Preparing a text corpus for language-model training: filtering, scoring, mixing, encoding."""
