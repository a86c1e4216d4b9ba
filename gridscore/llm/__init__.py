"""Operators for preparing language-model training data.

Each module holds one operator over tables of texts, web pages or
conversations, together with a job of (spark, folder) that applies it to a
whole table:

* ``decontamination`` -- finds benchmark passages in documents.
* ``line_dedup``      -- finds near-duplicate lines across all documents.
* ``token_counts``    -- document lengths in flat token files.
* ``warc``            -- Zstandard-compressed web archives.
* ``quality_model``   -- a linear quality classifier.
* ``chat_format``     -- chat templates with a loss mask.
* ``simhash``         -- near-duplicate documents by fingerprint.
* ``license_scan``    -- license notices inside texts.
* ``quality_rules``   -- rule-based quality filters.
* ``bpe``             -- byte-pair encoding and decoding.

``text_scan`` finds and hashes the words of Arrow string batches for several
of them; ``components`` finds connected components; ``files`` reads and
writes binary files in shared storage.
"""
