"""Operators that prepare a text corpus for language model training.

====================  ========================================================================
``importance``        Quality selection by importance resampling
``toxicity``          Toxic passage detection using maximum-scoring segments
``near_duplicates``   Near-duplicate text detection using bottom-k sketches
``near_vectors``      Near-duplicate embedding detection using E8 lattice hashing
``contamination``     Benchmark contamination detection using a prefix-filtered set join
``urls``              URL classification using rules and trust propagation on the link graph
``language_model``    Text scoring with a trigram model stored in Elias-Fano tries
``token_files``       Token ID files with frequency-ranked variable-length encoding
``packing``           Fixed-length sequence packing using least-squares pattern selection
``resharding``        Shard resizing using a minimum-cost flow of blocks
====================  ========================================================================

Documents are rows with a bigint ``doc_id`` and a string ``text``. Unless otherwise documented:

* Each row is a separate document, even if it is a duplicate or has a duplicate or null ID.
* Null text is treated as an empty string, and text is never truncated.
* Empty input produces an empty result.
* Other columns are ignored, regardless of name. Operators with a ``keep`` argument pass those
  columns through ahead of their output columns. On a name collision, the output column is used.

``queries`` applies each operator to the tables in a source directory. Nothing else in the library
depends on this package.
"""
