"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation with a general interface and the thin job that
applies it to the raw tables:

* :mod:`~quarry.llm.toxicity` - clause grammar for insults and threats
* :mod:`~quarry.llm.quality_model` - weak labels and a hashed linear scorer
* :mod:`~quarry.llm.quality_rules` - threshold table as one projection
* :mod:`~quarry.llm.simhash` - near copies by fingerprint
* :mod:`~quarry.llm.vector_dedup` - near copies by embedding
* :mod:`~quarry.llm.privacy` - personal data and the terms that reveal it
* :mod:`~quarry.llm.url_reputation` - URL rules and host reputation
* :mod:`~quarry.llm.byte_bpe` - byte-level BPE encoding and decoding
* :mod:`~quarry.llm.token_shards` - token ids as wavelet matrices
* :mod:`~quarry.llm.packing` - fixed-length training sequences
* :mod:`~quarry.llm.top_products` - exact search for the highest inner products
* :mod:`~quarry.llm.merkle_manifest` - one digest for a data set, with a proof per row
* :mod:`~quarry.llm.target_sampling` - documents drawn towards a target collection
"""
