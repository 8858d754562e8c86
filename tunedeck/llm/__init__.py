"""Preparation of text corpora for training language models: duplicate
removal, filtering, text extraction, mixing and tokenisation."""
