"""Operators that prepare a text corpus for training a language model.

They filter documents and URLs, remove near duplicates, benchmark contamination and secrets, detect licenses, and
convert the remaining text into token ids, token files and packed sequences. Two search operators rank documents for
queries and mine hard negatives. ``queries`` applies the text operators to the tables in an input directory.
The rest of the library does not depend on this package.
"""
