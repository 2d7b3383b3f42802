"""Preparing text corpora for language-model training.

Every module holds one operator over a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ...) or crawled pages, and a thin report function
``(spark, input_dir)`` that applies it to a whole input table:

- ``decontaminate``: benchmark passages found in documents, edited copies included;
- ``url_filter``: allow and block verdicts for page addresses;
- ``personal_data``: e-mail, IP, card and phone spans;
- ``quality_ranking``: a quality score learned from preference pairs;
- ``warc``: web archives with one gzip member per record and an offset index;
- ``line_dedup``: lines repeated across documents, removed batch by batch;
- ``ngram_join``: groups of documents with nearly equal word n-gram sets;
- ``source_mix``: interleaving sources to target weights;
- ``license_scan``: license notices inside documents;
- ``quality_rules``: length, symbol, repetition and distribution rules;
- ``whitening``: embedding vectors along their strongest components, at unit variance;
- ``manifest``: a hash tree over all documents, with a proof per document;
- ``repeated_bytes``: long byte strings that an earlier document already holds, removed.
"""
