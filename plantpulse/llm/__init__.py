"""Operators that prepare web text for language-model training.

Each module holds one operator and works on any DataFrame with the columns it
names. :mod:`plantpulse.llm.queries` applies them to the tables of a folder.

- ``packing``: documents into fixed-length token sequences
- ``url_filter``: allow and block lists for page addresses
- ``bpe_codec``: byte-pair encoding and decoding with a word automaton
- ``disclosure``: personal data and the terms that give it away
- ``token_counts``: token counts from a table of frequent words
- ``near_duplicates``: near-copies by SimHash
- ``main_text``: article text of web pages
- ``quality_rules``: quality verdicts from voting rules
- ``vector_search``: exact top-k inner-product search
- ``token_files``: compressed token files with random access
- ``exact_duplicates``: equal texts by radix tries
- ``manifest``: one hash for a dataset, and a proof for every row
- ``whitening``: principal components of vectors with unit variance
"""
