"""Operators that turn crawled pages and documents into training data.

Each module holds one operator: it takes DataFrames and returns DataFrames,
and a function of ``(spark, folder)`` applies it to the tables of a folder.

    warc         web archives with repeated payloads stored once
    extract      main text of web pages by tag-path ratios
    mixing       document copies that meet token targets per source
    linededup    reversible removal of lines that many documents share
    packing      documents packed into fixed-length training sequences
    neardup      groups of near-identical documents
    licences     licence notices found by rare words and their positions
    toxicity     toxic clauses found by a weighted pattern grammar
    quality      language quality against a trusted sample
    merkle       one digest for a table, with a proof for every row
    collocations phrases whose words occur together more often than apart
    repeats      passages that occur again anywhere, cut to the byte
    bitmaps      which of very many numbers may matter, in fixed size
    topk         exact nearest neighbours by inner product
    words        hashes of words and shingles for batches of texts
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to executors by value, so workers don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
