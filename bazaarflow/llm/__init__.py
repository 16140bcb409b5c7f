"""Jobs that prepare text corpora for training language models.

Each module holds one job on a table of documents (id, text, language,
source), web pages or embeddings.  Nothing else in the library imports
this package.
"""
