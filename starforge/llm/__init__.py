"""Operators that prepare text corpora for language-model training: dedup, decontamination, mixing, scoring, search."""
