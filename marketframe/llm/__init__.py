"""Preparation of text for language-model training, as Spark jobs.

Archives of crawled pages, sharding, packing into fixed-length sequences,
language-model scores, token counts, quality rules and a quality classifier,
near-duplicate detection, exact vector search and source mixing.
:mod:`marketframe.llm.jobs` applies each operator to a folder of tables.
"""
