"""Operators for preparing text corpora for language-model training.

Each module holds one operator over plain DataFrames, plus the job that applies it to a
folder of tables:

* ``warc``            web archive records: writing, and reading that recovers from damage
* ``topk``            exact top-k search by inner product
* ``extraction``      main text of web pages
* ``packing``         documents packed into fixed-length token sequences
* ``decontamination`` benchmark passages found in training documents
* ``repeats``         long passages repeated across documents
* ``sharding``        stable assignment of records to weighted shards
* ``quality``         document quality rules learnt from labels
* ``neardup``         near-duplicate documents
* ``secrets``         credentials and other high-entropy strings
* ``lexical``         ranked documents for a few search items
* ``bytepairs``       byte-level token ids of texts, and back
* ``phrases``         words that stand together more often than by chance
"""

from eventide.workers import ship_by_value

ship_by_value(__name__)
