"""SentencePiece encoding and decoding of whole texts."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rill.sources.tables import read_table

MARK = "▁"
#: Bytes of text taken apart at a time, and distinct words remembered, in one task.
STEP_BYTES, KNOWN_WORDS = 1 << 20, 100_000


class MarkedWords:
    """Encodes texts by segmenting each distinct marked word once.

    A marked word is a run of whitespace markers with what follows it up to
    the next one. If no piece of the model has a marker after another
    character, no merge crosses the start of a marked word, so the ids of a
    text are those of its marked words in a row. For other models whole
    texts are encoded.
    """

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(len(self.model)))
        sample = self.model.encode("a  ﬁ")  # some models rewrite characters or add no marker in front
        self.splits = (not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)
                       and self.model.decode(sample) == "a  ﬁ"
                       and self.model.id_to_piece(sample[0]).startswith(MARK))
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, which has no nulls, in a row, and the number of ids of each text."""
        if not self.splits:
            ids = self.model.encode(texts.to_pylist(), num_threads=1)
            return np.array([i for x in ids for i in x], dtype=np.int32), np.array([*map(len, ids)], dtype=np.int64)
        words = _marked_words(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.places) > KNOWN_WORDS:
            self.clear()
        new, alone = [w for w in distinct if w not in self.places], [self.model.piece_to_id(MARK)]
        for word, ids in zip(new, self.model.encode([w[1:] for w in new], num_threads=1), strict=True):
            self.places[word] = len(self.places)
            self.ids.extend(alone if word == MARK else ids)
            self.ends.append(len(self.ids))
        at = np.array([self.places[w] for w in distinct], dtype=np.int64)[coded.indices.to_numpy()]
        known = np.array(self.ends)
        start, size = known[at], known[at + 1] - known[at]
        ends = np.r_[0, np.cumsum(size)]
        ids = np.array(self.ids, dtype=np.int32)[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
        return ids, np.diff(ends[words.offsets.to_numpy() - words.offsets[0].as_py()])

    def column(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null text has none."""
        parts = [self.encode(some) for some in _steps(texts)]
        flat = np.concatenate([np.zeros(0, dtype=np.int32), *(ids for ids, _ in parts)])
        ends = np.cumsum(np.concatenate([[0], *(each for _, each in parts)]))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))


def _marked_words(texts: pa.Array) -> pa.ListArray:
    """The marked words of each text behind an empty string, which stands alone for an empty text.

    With every space turned into a marker, spaces are free to part the words:
    one goes before each marker and is taken back within a run of them.
    """
    marked = pc.binary_join_element_wise(MARK, pc.replace_substring(texts, " ", MARK), "")
    parted = pc.replace_substring(pc.replace_substring(marked, MARK, " " + MARK), MARK + " ", MARK)
    return pc.split_pattern(pc.if_else(pc.equal(texts, ""), "", parted), " ")


def encode(text: str | Column, model: str) -> Column:
    """The ids of the whole text, an array of int, as the model file ``model`` gives them.

    No begin or end ids and no sampling; names of control pieces in a text
    are ordinary text. A null or empty text has no ids.
    """
    proto = Path(model).read_bytes()

    @F.arrow_udf("array<int>")
    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = MarkedWords(proto)
        for column in columns:
            yield words.column(column)
            pa.default_memory_pool().release_unused()  # the worker process stays for later tasks

    return ids(text)


def decode(ids: str | Column, model: str) -> Column:
    """The text of an array of ids; null and empty arrays give an empty text."""
    proto = Path(model).read_bytes()

    @F.arrow_udf("string")
    def text(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=proto)
        for column in columns:
            yield _texts(processor, column)

    return text(ids)


def _texts(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    return pa.array([processor.decode(row.values.to_numpy().tolist()) if row.is_valid and len(row) else "" for row in ids], pa.string())


def _steps(column: pa.Array) -> Iterator[pa.Array]:
    """The texts of ``column``, null as empty, in runs of about ``STEP_BYTES`` bytes."""
    texts = pc.fill_null(column, "")
    run = np.cumsum(pc.binary_length(texts).to_numpy()) // STEP_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def tokenized(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``ids`` and ``decoded``, the text that the ids give back.

    One Python process encodes and decodes, so a task holds one model and ids go to Spark once.
    """
    proto = Path(model).read_bytes()

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = MarkedWords(proto)
        for column in columns:
            ids = words.column(column)
            yield pa.StructArray.from_arrays([ids, _texts(words.model, ids)], ["ids", "decoded"])
            del ids
            pa.default_memory_pool().release_unused()

    return docs.select(key, both(text).alias("tokens")).select(key, "tokens.ids", "tokens.decoded")


def default_model() -> str:
    """The 32,000-piece model in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text decoded from them."""
    model = model or default_model()
    return digests(tokenized(read_table(spark, folder, "documents"), model))


def digests(tokens: DataFrame, *more: str) -> DataFrame:
    """Comparable figures of ``tokenized`` rows: ``n_tokens``, ``ids_sha256``, ``decoded_sha256``; and columns ``more``."""
    return tokens.select("doc_id", *more, F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
