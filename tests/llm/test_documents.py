"""Document operators against plain-Python versions over small rows, odd ones included. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rill.llm import boilerplate, contamination, languages, near_copies, repeats, shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "e", "io", "um", "ark", "elt")]


def prose(seed, words=120, line=20):
    rng = random.Random(seed)
    text = [rng.choice(WORDS) for _ in range(words)]
    return "\n".join(" ".join(text[i:i + line]) for i in range(0, words, line))


def changed(text, seed, share):
    rng = random.Random(seed)
    return "".join(w if w.isspace() or rng.random() >= share else rng.choice(WORDS) for w in re.split(r"(\s+)", text))


def table(spark, texts):
    rows = [(i, t, "xx", f"s{(i or 0) % 3}", None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "é中 \U0001f600"), (905, prose(1) + "\n"), (905, prose(1) + "\n"),
       (906, prose(2, 30_000)), (None, "no id"), (None, None)]  # odd rows made up for the test


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("count", [1, 7, 40])
def test_shards_are_contiguous_even_and_gapless(spark, count):
    rng = random.Random(count)
    rows = [(i, rng.choice([0, 5, 50, 500]), "x") for i in range(400)] + [(None, None, "y"), (3, 7, "z"), (3, 7, "z")]
    data = spark.createDataFrame(rows, "doc_id long, size long, shard string").repartition(5)
    got = shards.balanced_shards(data, count).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, s) for i, s, _ in rows)
    got.sort(key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size or 0
    assert all(s == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / count
    assert all(abs(sizes[s] - mean) <= 500 for s in range(count))


def test_shards_of_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, size long")
    assert shards.balanced_shards(empty, 4).collect() == []


def test_near_copies_match_all_pairs(spark):
    texts = [(i, prose(i)) for i in range(40)]
    texts += [(100 + i, changed(prose(i % 6), i, 0.01 + 0.002 * (i % 12))) for i in range(60)]
    texts += [(200 + i, prose(i % 2).upper().replace(" ", " - ")) for i in range(10)] + ODD
    got = near_copies.near_copies(table(spark, texts).withColumn("class_id", F.lit("clash"))).collect()
    assert len(got) == len(texts)
    items = {i: re.findall(r"\w+", (t or "").lower()) for i, t in texts if i is not None}
    links = [(a, b) for a in items for b in items if a < b and items[a] and items[b] and plain_similarity(items[a], items[b]) >= 0.8]
    want = components(items, links)
    assert {r.doc_id: r.class_id for r in got if r.doc_id is not None} == want
    assert all(r.kept == (r.doc_id is None or r.class_id == r.doc_id) for r in got)


def test_near_copies_are_found_among_many_texts_with_the_same_passage(spark):
    passage = prose(1, 400)
    texts = [(i, f"{passage} {prose(1000 + i % 100, 60)} {prose(2000 + i, 40)}") for i in range(200)]
    got = near_copies.near_copies(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i % 100 for i in range(200)}


def plain_similarity(a, b):
    """Longest common subsequence over the places of both, by the textbook table."""
    if a == b:
        return 1.0
    if (Counter(a) & Counter(b)).total() < 0.6 * max(len(a), len(b)):
        return 0.0
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1] / (len(a) + len(b) - row[-1])


def test_word_similarity_is_that_of_the_full_table():
    rng = random.Random(3)
    for _ in range(300):
        a = rng.choices("abcdefgh", k=rng.randint(1, 40))
        b = [x for x in a if rng.random() > 0.1] + rng.choices("abcdefgh", k=rng.randint(0, 4))
        want = plain_similarity(a, b) if b else 0
        got = near_copies.word_similarity(a, b, 0.6)
        assert got == pytest.approx(want) if want >= 0.6 else got < 0.6


def test_near_copies_of_empty_table(spark):
    assert near_copies.near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def plain(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_benchmark_hits_match_a_scan_of_all_windows(spark):
    items = [(1, prose(50, 30)), (2, prose(51, 12)), (3, "Bark, felt; 3.5 Étude"), (4, None), (5, ""), (6, prose(50, 30)),
             (None, prose(52, 15)), (10, prose(50, 11)), (7, "short")]
    texts = [(i, prose(i)) for i in range(20)]
    texts += [(30 + i, prose(i, 17 + i) + " " + prose(50 + i % 3, 10 + i).upper() + ". " + prose(i + 9, 5)) for i in range(20)]
    texts += [(60, "a bark--FELT 3 5 Étude b"), (61, "bark felt 3 5 étude"), (62, prose(50, 30) * 30), (63, "short"), *ODD]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.benchmark_hits(table(spark, texts).withColumn("items", F.lit(1)), bench).collect()
    windows = defaultdict(set)
    for item, text in items:
        words = plain(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[at:at + 10])] |= {str(item)} - {"None"}
    lengths = {len(w) for w in windows}
    want = Counter()
    for doc, text in texts:
        words, places, found = plain(text), set(), set()
        for n in lengths:
            for at in range(len(words) - n + 1):
                if (w := tuple(words[at:at + n])) in windows:
                    places |= set(range(at, at + n))
                    found |= windows[w]
        want[doc, len(words), tuple(sorted(places)), tuple(sorted(found))] += 1
    assert Counter((r.doc_id, r.n_words, tuple(r.spans), tuple(r["items"])) for r in got) == want
    assert sum(bool(spans) for _, _, spans, _ in want) > 10


def test_only_documents_with_benchmark_passages_are_dropped(spark):
    leak, clean = prose(50, 30), prose(1)
    texts = [(1, leak), (1, clean), (2, clean + leak.upper()), (None, leak), (None, clean), (3, None), (4, "")]
    bench = spark.createDataFrame([(1, leak)], "item_id long, text string")
    got = contamination.without_contaminated(table(spark, texts), bench).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter([(1, clean), (None, clean), (3, None), (4, "")])
    assert contamination.without_contaminated(table(spark, texts), bench.limit(0)).count() == len(texts)


def test_text_made_of_benchmark_passages_is_searched_in_one_go(spark):
    leak = prose(50, 30)
    bench = spark.createDataFrame([(1, leak), (2, "bark felt")], "item_id long, text string")
    hits = contamination.benchmark_hits(table(spark, [(1, f"{leak} " * 2000)]), bench).collect()
    assert [len(r.spans) for r in hits] == [60_000]


def test_benchmark_hits_of_empty_tables(spark):
    docs, bench = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert contamination.benchmark_hits(docs, bench).collect() == []
    assert [r.spans for r in contamination.benchmark_hits(table(spark, [(1, "a b")]), bench).collect()] == [[]]


def repeated_words(texts, least):
    """Places of the words of each text inside a run of ``least`` words that stands earlier, by looking at every run."""
    seen, out = set(), {}
    for doc, text in texts:
        words = [w.lower() for w in re.findall(r"\w+", text)]
        runs = [tuple(words[i:i + least]) for i in range(len(words) - least + 1)]
        out[doc], own = set(), {}
        for i, run in enumerate(runs):
            if run in seen or own.setdefault(run, i) <= i - least:
                out[doc] |= set(range(i, i + least))
        seen.update(runs)
    return out


def test_repeated_passages_stay_once_wherever_they_begin(spark):
    def sentences(seed, words):
        return ". ".join(prose(seed * 1000 + i, n, n) for i, n in enumerate([7, 12, 3, 16] * (words // 38 + 1)))

    passage, least = sentences(70, 76), repeats.LEAST_WORDS
    middle = " ".join(passage.split()[3:-2])  # begins and ends inside a sentence
    texts = [(i, f"{prose(500 + i, 45, 30)} left{i} {(passage, middle, '')[i % 3]} right{i} {prose(300 + i, 50, 25)}") for i in range(30)]
    texts += [(40, f"{prose(540, 31, 31)} {passage.upper()}\nend of it"), (41, f"{middle}\n{prose(41, 9)}\n{middle}"),
              (42, " ".join(passage.split()[:20])), *ODD]
    got = repeats.repeated_passages(table(spark, texts)).collect()
    assert len(got) == len(texts)
    original = dict(texts)
    want = repeated_words(sorted((i, t) for i, t in original.items() if i is not None and t), least)
    for r in got:
        if r.text is None or r.doc_id is None:
            continue
        whole, starts = original[r.doc_id], [m.start() for m in re.finditer(r"\w+", original[r.doc_id])]
        rest = whole
        for span in reversed(r.removed):
            rest = rest[:span.start] + rest[span.start + span.length:]
        assert rest == r.text
        cut = {i for i, at in enumerate(starts) for x in r.removed if x.start <= at < x.start + x.length}
        assert cut == want.get(r.doc_id, set()), r.doc_id
    assert {x.kept_in for r in got if r.doc_id == 40 for x in r.removed} == {0}
    assert next(r.text for r in got if r.doc_id == 40) == f"{prose(540, 31, 31)} \nend of it"
    assert repeats.repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_passages_of_short_lines_stay_once(spark):
    poem, verse = prose(80, 70, 7), prose(81, 12, 6)
    texts = [(1, f"own one\n{poem}\nown end"), (2, f"{prose(2, 30, 30)}\nown two\n\n{poem.upper()}\nlast"), (3, poem), (4, verse),
             (5, f"{verse}\nown five"), (6, "\n".join(["again and again it says this line"] * 12))]
    got = {r.doc_id: r for r in repeats.repeated_passages(table(spark, texts)).collect()}
    original = dict(texts)
    assert [got[i].text for i in (1, 4, 5)] == [original[i] for i in (1, 4, 5)]
    assert got[2].text == f"{prose(2, 30, 30)}\nown two\n\nlast" and got[3].text == ""
    assert {x.kept_in for i in (2, 3) for x in got[i].removed} == {1}
    assert original[6].startswith(got[6].text) and 7 <= len(got[6].text.split()) < 25  # no part of a loop but its start


def test_boilerplate_is_what_enough_sites_share(spark):
    rows = []
    for i in range(200):
        lines = [f"own line {i} " + prose(i, 12), "", " On Every Page " if i % 2 else "on every page"]
        lines += ["on nine sites"] * (i % 20 < 9) + ["on ten sites"] * (i % 20 < 10) + ["many times on one site"] * (i % 20 == 4)
        rows.append((i, "\n".join(lines), "xx", None if i == 199 else f"s{i % 20}", i))
    rows += [(300 + i, "on every page\non ten sites", "xx", "s1", i) for i in range(3)]
    rows += [(i, t, None, None, None) for i, t in ODD]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = boilerplate.without_boilerplate(docs)
    assert got.columns == docs.columns and got.count() == len(rows)
    texts = {r.doc_id: r.text for r in got.collect()}
    for doc, text, *_ in rows[:200]:
        assert texts[doc] == "\n".join(x for x in text.split("\n") if x.strip().lower() not in ("on every page", "on ten sites"))
    assert texts[300] == "" and texts[900] is None and texts[902] == " \n\t"
    assert boilerplate.without_boilerplate(spark.createDataFrame([], SCHEMA)).collect() == []


def test_boilerplate_is_cut_from_pages_with_little_else_but_copies_stay(spark):
    notice, menu, article = prose(90, 30, 30), prose(92, 40, 5), prose(91, 100)
    rows = [(i, f"{notice}\n{prose(i, 60)}", None, f"s{i}", None) for i in range(12)]
    rows += [(100 + i, f"{notice}\nown {i}", None, f"s{i}", None) for i in range(12)]
    rows += [(200 + i, f"{notice}\n{article}\ncopy {i // 12}", None, f"s{i}", None) for i in range(24)]
    rows += [(300 + i, f"{menu}\none more {i}", None, f"s{i}", None) for i in range(200)]
    texts = {r.doc_id: r.text for r in boilerplate.without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts == {i: text.removeprefix(notice + "\n").removeprefix(menu + "\n") for i, text, *_ in rows}


SOUNDS = {"aa": "ka to mi ra su no".split(), "bb": "gren schö falt wick brum".split(), "cc": "elle oix étu ament que".split()}


def spoken(language, seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SOUNDS[language], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    data = [(i, spoken(k, i, 60), k) for i, k in enumerate(list(SOUNDS) * 40)]
    model = languages.fit(spark.createDataFrame(data, "doc_id long, text string, lang string"), per_language=30)
    assert model.languages == ("aa", "bb", "cc", languages.UNKNOWN)
    rng = random.Random(1)
    rows = [(1000 + i, spoken(k, 1000 + i, 1 + i % 9), k, k if i % 5 else None, f"{k}-host", k) for i, k in enumerate(list(SOUNDS) * 60)]
    noise = "".join(rng.choices("0123456789abcdefXYZ{}#%&/=+", k=3000))
    rows += [(1, noise, None, None, None, None), (2, None, None, "aa", "aa-host", "aa"), (3, "", None, None, None, None)]
    test = spark.createDataFrame(rows, "doc_id long, text string, truth string, declared string, host string, suffix string")
    got = {r.doc_id: r for r in languages.identify(test.withColumn("language", F.lit(0)), model, declared="declared",
                                                    host="host", suffix="suffix").collect()}
    assert len(got) == len(rows)
    right = [got[i].language == truth for i, _, truth, *_ in rows[:-3]]
    assert sum(right) >= 0.98 * len(right)
    assert [got[i].language for i in (1, 2, 3)] == [languages.UNKNOWN] * 3


def test_languages_without_labels_or_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = languages.fit(empty)
    assert model.languages == (languages.UNKNOWN,)
    assert [r.language for r in languages.identify(table(spark, [(1, "some text")]), model).collect()] == [languages.UNKNOWN]
    trained = languages.fit(table(spark, [(1, prose(1))]))
    assert languages.identify(empty, trained, declared="lang", host="source").collect() == []


def test_page_addresses_and_markup_decide_where_the_text_cannot(spark, tmp_path):
    # Made-up languages that share one phrase, and made-up pages.
    words = {"aa": "kavola mituro senapi", "bb": "brixt gwundh skelf"}
    both = "omen delar omen delar"
    docs = [(f"{own} {both} {i}", lang) for lang, own in words.items() for i in range(40)]
    spark.createDataFrame(docs, "text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    page = "<html lang='{0}'><script>{2}</script><body><p>{1}</p></body></html>"
    pages = [(f"https://www.site.{lang}/{i}", page.format(lang, own, words["aa"] * 9)) for lang, own in words.items() for i in range(40)]
    pages += [(f"https://www.site.{lang}:80/same", page.format(lang, both, "")) for lang in words]
    pages += [("https://www.site.aa/other", page.format("aa", words["bb"] * 3, "")), ("https://www.site.aa/none", None), (None, "<p> </p>")]
    spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet"))
    got = {r.page_id: r for r in languages.page_languages(spark, str(tmp_path)).collect()}
    assert len(got) == len(pages)
    assert [got[i].language for i in range(85)] == ["aa"] * 40 + ["bb"] * 40 + ["aa", "bb", "bb"] + [languages.UNKNOWN] * 2
    assert (got[81].host, got[81].declared) == ("www.site.bb", "bb")
