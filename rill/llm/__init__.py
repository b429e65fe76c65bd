"""Jobs that prepare text corpora for training language models.

Each module holds one operator with a general interface and a ready-made
job ``(spark, folder) -> DataFrame`` over the tables of ``folder``:

* ``shards``         contiguous shards of nearly equal size
* ``vectors``        near-duplicate embeddings
* ``repeats``        passages that repeat across documents
* ``contamination``  benchmark passages inside documents
* ``languages``      language identification from text, markup and host
* ``near_copies``    near-duplicate documents
* ``pieces``         SentencePiece encoding and decoding
* ``chat``           chat transcripts from event logs
* ``warc``           Zstandard-compressed WARC archives
* ``boilerplate``    lines that many sites share
* ``runs``           passages that repeat one after the other
* ``quality``        text quality by learned rules
* ``manifest``       Merkle trees that prove every row unchanged

``held`` and ``components`` are helpers of these modules.
"""
