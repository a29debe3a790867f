"""The positional inverted index: documents, postings, statistics, and their storage."""
