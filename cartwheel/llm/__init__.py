"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``cartwheel.llm.jobs`` applies them to the corpus
tables (documents, labels, pages, embeddings) in a folder.  Nothing outside this package needs it.
"""
