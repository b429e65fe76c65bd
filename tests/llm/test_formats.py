"""Exact round trips and brute-force comparisons over small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rill.llm import chat, components, pieces, vectors, warc


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 160)}, 201: 200}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize("block_rows", [10_000, 60])
def test_similar_vectors_match_all_pairs(spark, block_rows):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    rows = [*base, *(base[i % 20] + rng.normal(size=16) * 0.3 for i in range(150)), *(base[0] * k for k in (1, 2, 1e-20, 1e20)), base[1]]
    rows = [[float(np.float32(x)) for x in v] for v in rows]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    data = [(i, v, 1) for i, v in enumerate(rows)] + [(1000 + i, v, None) for i, v in enumerate(odd)] + [(3, rows[3], 1)]
    got = vectors.similar_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>, n_links int"),
                                  block_rows=block_rows).collect()
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    reach = np.arange(len(rows))
    for _ in rows:
        reach = np.minimum(reach, np.where(linked, reach[None, :], len(rows)).min(axis=1))
    want = {i: (int(n), int(c)) for i, (n, c) in enumerate(zip(linked.sum(axis=1), reach, strict=True))}
    want |= {1000 + i: (0, 1000 + i) for i in range(6)} | {1006: (1, 1006), 1007: (1, 1006)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want and len(got) == len(want)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_rounding_bound_holds():
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(300, 24)) * rng.exponential(size=(300, 24)) ** 3
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rounded = vectors.Rounded(rows)
    for cosine in (0.3, 0.6, 0.9):
        possible = set(zip(*(x.tolist() for x in rounded.possible(rounded, cosine)), strict=True))
        assert set(zip(*(x.tolist() for x in np.nonzero(rows @ rows.T >= cosine)), strict=True)) <= possible


def test_pieces_equal_the_library(spark):
    rng = random.Random(6)
    parts = ["the", "étude", " ", "  ", "\n", "\t", "▁", "\U0001f600", "</s>", "<unk>", "ﬁ", "中文", "\x00", "'s", "2024", "\r\n", "　", "Wort"]
    texts = ["", " ", "a", None, "x" * 5000, *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(500))]
    texts.append(" ".join(rng.choices(parts, k=200_000)))
    model = pieces.default_model()
    data = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    library = SentencePieceProcessor(model_file=model)
    for r in pieces.tokenized(data, model).collect():
        want = library.encode(texts[r.doc_id] or "")
        assert r.ids == want, repr(texts[r.doc_id])[:80]
        assert r.decoded == library.decode(want)
    assert pieces.tokenized(data.limit(0), model).collect() == []


def test_chat_events_fold_and_read_back(spark):
    tricky = "<|end|><|start|>assistant<|text|> <\\|end|> <\\\\| \\ <<|| </s>[INST]\n"  # made up to look like marks
    events = [
        (1, 1, 1, "user", "delta", "Hel"), (1, 2, 1, None, "delta", "lo"), (1, 3, 2, "assistant", "delta", "no"),
        (1, 4, 2, "assistant", "regenerate", None), (1, 5, 2, "assistant", "delta", tricky), (1, 6, 2, "assistant", "delta", "!"),
        (1, 7, 1, "user", "edit", "Hi"), (1, 7, 1, "user", "edit", "Hi"), (1, 8, 3, "assistant", "delta", None),
        (2, 1, 1, tricky, None, "x" * 100_000), (2, 1, 2, None, "regenerate", "again"), (None, 1, 1, "assistant", "delta", "a")]
    log = spark.createDataFrame([(*e, 0) for e in events],
                                "conv_id long, seq long, message long, role string, kind string, text string, turns int")
    want = {1: [("user", "Hi"), ("assistant", tricky + "!"), ("assistant", "")], 2: [(tricky, "x" * 100_000), ("", "again")],
            None: [("assistant", "a")]}
    done = chat.rendered(chat.final_messages(log)).select("conv_id", chat.parsed("formatted").alias("turns"), "formatted",
                                                          chat.learned("segments").alias("learned"))
    rows = {r.conv_id: r for r in done.collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in rows.items()} == want
    assert {k: r.learned for k, r in rows.items()} == {
        k: "".join(t for role, t in turns if role == "assistant") for k, turns in want.items()}
    digest = {r.conv_id: r.turns_sha256 for r in chat.transcripts(log).collect()}
    assert digest[1] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in want[1]).encode()).hexdigest()
    assert chat.transcripts(log.limit(0)).collect() == []


def test_archives_read_back(spark, tmp_path):
    rng = random.Random(8)
    long = ["".join(rng.choices("abcdef <>/é", k=rng.randint(100, 3000))) for _ in range(60)]
    pages = [(i, f"http://h/{i}", long[i * i % 60]) for i in range(300)]
    pages += [(400, None, None), (401, "http://h/\r\nX: y", ""), (402, "u", "short"), (403, "u", "short"), (None, "u", long[0]),
              (404, "u", "z" * 3_000_000), (5, "http://h/5", long[25])]
    data = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    paths = warc.write_archives(data.repartition(4), f"file://{tmp_path}")
    got = warc.read_archives(paths).collect()
    assert len(got) == len(pages)
    first = {}
    for i, _, html in pages:
        if html and len(html.encode()) >= 100 and i is not None:
            first[html] = min(first.get(html, i), i)
    html_of = {i: (html or "").encode() for i, _, html in pages}
    for r in got:
        payload = html_of[r.page_id]
        keeper = first.get(payload.decode(), r.page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if keeper == r.page_id else ("revisit", keeper))
        assert r.payload == (payload if keeper == r.page_id else None)
    assert warc.read_archives(warc.write_archives(data.limit(0), f"file://{tmp_path}/none")).collect() == []
    name = next(x for x in os.listdir(tmp_path) if x.endswith(".zst"))
    content = (tmp_path / name).read_bytes()
    (tmp_path / "cut.warc.zst").write_bytes(content[:-20])
    with pytest.raises(Exception, match="cut short"):
        warc.read_archives(spark.createDataFrame([(f"file://{tmp_path}/cut.warc.zst",)], "path string")).collect()
    with pytest.raises(ValueError, match="wrong content length"):
        warc._parsed(warc._record(1, "u", b"abc", hashlib.sha256(b"abc").hexdigest(), None) + b"x", "here")


def test_stages_keep_clean_documents_and_handle_odd_rows(spark, tmp_path):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        kept = stage(spark, docs, folder)
        assert number == len(corpus_pipeline.STAGES) - 1 or kept.dtypes == docs.dtypes
        kept.write.parquet(f"{tmp_path}/{number}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.select("doc_id").exceptAll(before.select("doc_id")).count() == 0
        assert docs.where(F.col("doc_id").isNotNull()).count() > 0.6 * before.count()
