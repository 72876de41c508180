"""Preparation of text corpora for training language models: filters, duplicates, tokenizing, chat formatting."""
