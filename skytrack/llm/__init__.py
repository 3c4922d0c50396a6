"""Corpus preparation: operators that clean, de-duplicate, label and mix
text documents for language-model training.

Every operator takes a DataFrame of documents and keeps working when ids or
texts are null, texts are empty or very long, rows repeat, the table is
empty, or the input carries extra columns. ``jobs`` holds the runners.
"""
