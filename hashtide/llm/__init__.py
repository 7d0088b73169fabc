"""Preparation of large text corpora for language-model training.

Each module is one operator over a table of documents (or embeddings, page addresses,
conversations) and can be used alone:

* ``quality`` -- a trained quality score per document
* ``near_duplicates`` -- groups of documents with nearly the same words
* ``packing`` -- documents cut and packed into fixed-length token sequences
* ``chat_format`` -- dialogues rendered from every participant's point of view
* ``language_id`` -- language of every word and document
* ``decontamination`` -- passages of a benchmark found in the documents
* ``sharding`` -- stable assignment of rows to shards
* ``embedding_duplicates`` -- groups of nearly equal vectors
* ``license_scan`` -- license statements in texts
* ``prefix_tree`` -- the tree of shared beginnings of conversations
* ``hard_negatives`` -- vectors of other labels that are nearly as close as those of the same
* ``url_filter`` -- allow and block rules for page addresses
* ``secret_scan`` -- credentials found in texts, and their redaction

``reports`` applies each operator to the tables of a folder.
"""
