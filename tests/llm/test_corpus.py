"""The corpus operators against brute force, the tokenizer libraries and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from base64 import b64encode
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartwatch.llm import exact_dedup, line_dedup, mixing, near_duplicates, nearest, secret_scan, sharding, toxicity
from chartwatch.llm.byte_pairs import Vocabulary, decode, encode, replay_merges
from chartwatch.llm.storage import scratch_path
from chartwatch.llm.token_counts import count_tokens
from chartwatch.llm.words import WordHasher, text_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def random_texts(seed: int, n: int, alphabet: list[str], longest: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated and very long texts, and characters of every width."""
    pieces = ["a", "b", "the", "tion", " ", "  ", "\n", "\t", "'s", "'re", "'r", "1", "½", "é", "漢", "🙂", "!", "<|endoftext|>", " "]
    return [None, "", " ", "\n\n ", "x", "x", "ab" * 40_000, " " * 999, *random_texts(1, 300, pieces, 25)]


def test_token_counts_equal_the_library(documents, tokenizers_dir):
    from tokenizers import Tokenizer

    path, texts = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), odd_texts()
    got = dict(count_tokens(documents(enumerate(texts)), path).select("doc_id", "n_tokens").collect())
    want = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert got == {i: len(e.ids) for i, e in enumerate(want)}
    assert count_tokens(documents([]), path).count() == 0


def test_ids_equal_the_library_and_decode_to_the_text(documents, tokenizers_dir):
    import base64

    import tiktoken

    path, texts = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"), odd_texts()
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode(encode(documents(enumerate(texts)), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert decode(encode(documents([]), path), path).count() == 0


def run_set(text: str | None) -> frozenset:
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def smallest_reachable(sets: dict[int, frozenset]) -> dict[int, int]:
    group = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while any(group[i] != group[j] for i, j in links):
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return group


def test_near_duplicates_equal_all_pairs(documents):
    rng = random.Random(3)
    texts: list[str | None] = [None, "", "  ", "Two words", "two WORDS", "two  words\n", "other"]
    for family in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randint(5, 90))]
        for _ in range(rng.choice((1, 2, 25))):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(9)}"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts, 100))
    rng.shuffle(rows)
    sets = {i: run_set(t) for i, t in rows}
    want = smallest_reachable(sets)
    docs = documents([*rows, (None, texts[-1]), rows[0]])
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id} == {i: (len(sets[i]), g, g == i) for i, g in want.items()}
    assert len(got) == len(rows) + 2
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *want.values()}
    assert near_duplicates.near_duplicates(documents([])).count() == 0


def test_exact_duplicates_equal_sql_and_later_deliveries_are_compared(spark, documents):
    texts = [(3, "a  b"), (1, "a\tb"), (2, "a b "), (5, None), (4, ""), (9, "a\n\nb"), (9, "a b")]
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "digests"), buckets=4)
    got = sorted(map(tuple, index.add(documents(texts)).collect()))
    with duckdb.connect() as db:
        db.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
        db.executemany("INSERT INTO documents VALUES (?, ?)", texts)
        assert got == sorted(db.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall())
    later = {r.doc_id: (r.keep_id, r.kept) for r in index.add(documents([(0, "a b"), (7, "new"), (None, "unnamed")])).collect()}
    assert later == {0: (1, False), 7: (7, True), None: (None, True)}
    fresh = exact_dedup.DigestIndex(spark, scratch_path(spark, "digests"), buckets=4)
    kept = exact_dedup.drop_copies(documents([*texts, (1, "a\tb")]), fresh)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert fresh.add(documents([])).count() == 0


def secrets_in(text: str | None) -> list[tuple]:
    assign = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    rules = [("assign", assign, 2, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]
    found = [(m.start(), k, kind, m.end()) for k, (kind, rule, group, least) in enumerate(rules) for m in rule.finditer(text or "") if len(m[group]) >= least]
    return sorted(found)


def test_secrets_equal_python_and_texts_are_scanned_once(spark, documents):
    # made-up credentials
    pieces = ["password", "Token", "API_KEY", "apikey", "=", ":", " ", "'", '"', "abcdef0123456789", "AKIA", "ABCDEFGH12345678", "é", "🙂", "secret=", "short", "\n"]
    rows = [*enumerate([None, "", *random_texts(2, 500, pieces, 12)]), (7, "token=abcdefghijklmnop"), (None, "AKIA" + "A" * 14)]
    ledger = secret_scan.Ledger(spark, scratch_path(spark, "ledger"))
    got = [(r.doc_id, [tuple(f) for f in r.findings]) for r in ledger.scan(documents(rows)).collect()]
    assert Counter(map(repr, got)) == Counter(repr((i, secrets_in(t))) for i, t in rows)
    scanned = ledger.rows().count()
    assert scanned == 3 * len({t or "" for _, t in rows})
    ledger.scan(documents([*rows, (1, "a new text")]))
    assert ledger.rows().count() == scanned + 3


def one_apart(a: list, b: list) -> bool:
    """Whether leaving out one unit of either or both at one place makes the lists equal."""
    same = [i for i in range(len(a)) if len(a) == len(b) and a[:i] + a[i + 1 :] == b[:i] + b[i + 1 :]]
    return bool(same) or any(a[:i] + a[i + 1 :] == b for i in range(len(a))) or any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_line_dedup_equals_comparing_all_lines(documents):
    rng = random.Random(5)
    lines = [" ".join(f"w{rng.randrange(60)}" for _ in range(rng.randint(3, 14))) for _ in range(30)]
    lines += ["".join(rng.choice("今日は天気が とても良い") for _ in range(rng.randint(8, 30))) for _ in range(10)]
    docs = []
    for i in range(60):
        text = []
        for line in rng.sample(lines, 4):
            apart = rng.choice((" ", ""))
            units = line.split() if apart else [*line]
            for _ in range(rng.choice((0, 1, 1, 2))):
                at = rng.randrange(len(units) + 1)
                units[at : at + rng.randint(0, 1)] = rng.choice(([], ["は"], [f"w{rng.randrange(60)}"]))
            text.append(apart.join(units))
        docs.append((i, "\n".join(text)))
    seen, want = [], {}
    for i, text in docs:
        kept = []
        for line in text.split("\n"):
            words = line.split()
            kind, units = ("words", words) if len(words) >= 6 else ("characters", re.findall(r" ?\S", " ".join(words)))
            near = [u for k, u in seen if k == kind and min(len(u), len(units)) >= {"words": 6, "characters": 12}[kind]]
            if not words or (kind, units) not in seen and not any(one_apart(units, u) for u in near):
                kept.append(line)
            seen.append((kind, units))
        want[i] = "\n".join(kept)
    odd = [(100, None), (101, ""), (102, "\n\n"), (None, "one two three four five six seven eight")]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents([*docs, *odd])).collect()}
    assert got == want | dict(odd)
    assert line_dedup.drop_repeated_lines(documents([])).count() == 0


def test_a_text_of_very_many_lines(documents):
    lines = [f"a{i} b{i} number {i} of a text" for i in range(200_000)]
    row = line_dedup.drop_repeated_lines(documents([(1, "\n".join([*lines, lines[5], "the end", "a9 b9 number x of a text"]))])).first()
    assert (row.text, row.lines_dropped) == ("\n".join([*lines, "the end"]), 2)


def test_very_short_lines_go_as_exact_repeats_only(documents):
    rows = [(1, "Read more\n\n今日は天気がとても良いので散歩に行きました。"), (2, "今日は天気がとても良いので散歩に行きました。\n\nread  more\nread less"), (3, "read\nmore\nread")]
    got = {r.doc_id: (r.text, r.lines_dropped) for r in line_dedup.drop_repeated_lines(documents(rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("\nread less", 2), 3: ("read\nmore", 1)}


def test_shards_are_even_and_stable(documents):
    names = [f"s{k}" for k in range(10)]
    table = [names[s] for s in sharding.lookup_table(names, 10_007)]
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = [names[:-1][s] for s in sharding.lookup_table(names[:-1], 10_007)]
    moved = sum(a != b for a, b in zip(table, fewer) if a != names[-1])
    assert moved < 0.15 * len(table)
    rows = sharding.assign_shards(documents([(1, "a"), (1, "b"), (None, "c"), (2, None)]), names).collect()
    assert len(rows) == 4 and all(r.shard in names for r in rows)
    assert len({r.shard for r in rows if r.doc_id == 1}) == 1
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 10_000)


@pytest.mark.parametrize("exact", [True, False])
def test_nearest_vectors(spark, exact):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 900)] + rng.normal(size=(900, 16)) * 0.05
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (1200, [1.0]), (None, rows[0][1])]
    table = spark.createDataFrame([*rows, *odd, rows[50]], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got: dict[int, list] = {}
    for r in nearest.nearest(table, F.col("vec_id") % 50 == 0, exact=exact).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    length = np.sqrt((vectors**2).sum(1))
    hits = 0
    for q in range(0, 900, 50):
        near = (vectors * vectors[q]).sum(1) / (length * length[q])
        near[q] = -9
        want = np.lexsort((np.arange(900), -near))[:5].tolist()
        assert not exact or got[q] == want
        hits += len({*got[q]} & {*want})
    assert got.keys() == {*range(0, 900, 50)} and hits >= 0.7 * 5 * 18
    assert nearest.nearest(table.limit(0), F.lit(True)).count() == 0


def test_toxicity_on_held_out_texts(spark, documents):
    # made-up insults among made-up words
    rng = random.Random(4)
    rows, labels = [], {}
    for i in range(600):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(5, 80))]
        labels[i] = int(i % 5 == 0)
        if labels[i]:
            words[rng.randrange(len(words))] = rng.choice(["grobian", "dolt"])
        rows.append((i, " ".join(words)))
    docs = documents([*rows, (1000, None), (1001, "")])
    known = spark.createDataFrame([(i, t) for i, t in labels.items() if i < 400] + [(1000, 1), (2, None)], "doc_id BIGINT, toxic INT")
    net = toxicity.fit(docs, known)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, net).collect()}
    wrong = [i for i in range(400, 600) if (scores[i] >= 0.5) != labels[i]]
    assert len(wrong) <= 4 and all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001]
    kept = toxicity.drop_toxic(docs, net)
    assert kept.columns == docs.columns and {1000, 1001} <= {r.doc_id for r in kept.collect()}
    assert toxicity.score(documents([]), toxicity.fit(docs, known.limit(0))).count() == 0


def test_training_reads_whole_texts():
    # made-up insults at the end of long texts of made-up words
    rng = random.Random(7)
    texts = [" ".join([*(f"w{rng.randrange(3000)}" for _ in range(2500)), "dolt" if i % 4 == 0 else "end"]) for i in range(400)]
    net = toxicity.train(pa.array(texts), np.array([i % 4 == 0 for i in range(400)], np.float32))
    data, offsets = text_bytes(pa.array(["w1 w2 dolt", "w1 w2 end"]))
    toxic, clean = net.score(*net.rows(data, offsets, WordHasher()), net.terms())
    assert toxic >= 0.5 > clean


def peak_memory(run) -> int:
    """Bytes that a call holds at most beyond what was held before it."""
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_training_keeps_a_few_bytes_a_word():
    texts = pa.array([f"w{i % 7} common words {i % 2} " * 5_000 for i in range(100)])
    labels = np.arange(100, dtype=np.float32) % 2
    assert peak_memory(lambda: toxicity.train(texts, labels, epochs=1, batch=1)) < 18 * 4 * 5_000 * 100


def test_merging_looks_pairs_up_in_bounded_runs():
    tokens = [*(bytes([b]) for b in range(256)), b"ab", b"cd", b"abcd"]
    vocabulary = Vocabulary(b"\n".join(b64encode(t) + b" %d" % k for k, t in enumerate(tokens)))
    data = np.frombuffer(b"abcdxyab" * (1 << 17), np.uint8)
    ids, first = replay_merges(data, np.arange(0, len(data) + 1, 8), vocabulary)
    assert ids.reshape(-1, 4).tolist() == [[258, 120, 121, 256]] * (1 << 17) and first[-1] == len(ids)
    assert peak_memory(lambda: replay_merges(data, np.arange(0, len(data) + 1, 8), vocabulary)) < 75 * len(data)


def test_thresholds_rest_on_all_clean_labels_and_whole_texts(spark, documents, monkeypatch):
    # made-up insults among made-up words; in the language xx one of them is harmless and comes late in long texts
    monkeypatch.setattr(toxicity, "TRAINING_TEXTS", 300)
    rng = random.Random(6)
    words = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    rows = [(i, f"{words(4000)} dolt" if i % 20 == 1 else f"{words(30)} {'dolt' if i % 5 == 0 else ''}") for i in range(600)]
    docs = documents(rows).withColumn("lang", F.when(F.col("doc_id") % 20 == 1, "xx"))
    known = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows], "doc_id BIGINT, toxic INT")
    net = toxicity.fit(docs, known)
    scores = toxicity.score(docs, net).where("doc_id % 5 != 0").groupBy(F.coalesce("lang", F.lit(""))).agg(F.max("score")).collect()
    assert max(top for _, top in scores) >= 0.5
    assert len(scores) == 2 and all(top < net.thresholds[name] <= max(0.5, top + 1e-9) for name, top in scores)
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, net).select("doc_id").collect()}
    assert {i for i, _ in rows if i % 5} <= kept


def test_rates_meet_the_targets(spark, documents):
    plain = lambda i: " ".join(f"w{(i * 7 + k) % 97}" for k in range(30))
    junk = lambda i: f"buy{i % 3}### " * 30
    docs = documents([*((i, plain(i) if i % 4 else junk(i)) for i in range(400)), (900, None), (901, ""), (None, "x")])
    labels = [(i, "good" if i % 4 else "poor") for i in range(150)] + [(None, "good"), (150, None), (151, "unknown"), (5000, "poor")]
    labels = spark.createDataFrame(labels, "doc_id BIGINT, domain STRING")
    rated = mixing.domain_rates(docs, labels, {"good": 0.9, "poor": 0.1})
    total = [rated.agg(F.sum(F.col("n_tokens") * F.col("rate") * F.col("membership")[k])).first()[0] for k in (0, 1)]
    assert total[0] / sum(total) == pytest.approx(0.9, abs=0.01)
    assert rated.where("rate < 0").isEmpty() and rated.count() == 403
    drawn = mixing.sample(rated, repeat=False)
    assert drawn.where(F.col("doc_id") % 4 != 0).count() >= 295
    assert mixing.domain_rates(documents([]), labels, {"good": 1.0}).count() == 0


def test_rates_equal_least_squares_and_known_token_counts_are_used(spark, documents):
    # the nearest rates to one that meet the targets solve a linear system while none of them is negative
    rng = random.Random(9)
    docs = documents([(i, " ".join(f"w{rng.randrange(50)}" for _ in range(rng.randint(5, 60))) if i % 3 else "sale!!! $$$ " * rng.randint(2, 20)) for i in range(300)])
    labels = spark.createDataFrame([(i, "good" if i % 3 else "poor") for i in range(100)], "doc_id BIGINT, domain STRING")
    docs = docs.withColumn("size", F.length("text") * 3)
    rows = mixing.domain_rates(docs, labels, {"good": 0.8, "poor": 0.2}, tokens="size").collect()
    assert all(r.n_tokens == 3 * len(r.text) for r in rows)
    member, size = np.array([r.membership for r in rows]), np.array([r.n_tokens for r in rows], float)
    have = size @ member
    goal = min(have / [0.8, 0.2]) * np.array([0.8, 0.2])
    step = np.linalg.solve((member * size[:, None]).T @ member, goal - have)
    assert (1 + member @ step).min() >= 0
    assert np.allclose([r.rate for r in rows], 1 + member @ step, atol=0.02)


def test_expected_token_shares_meet_the_targets(spark, tokenizers_dir):
    from chartwatch.llm import queries

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rated = queries.document_rates(spark, folder).select("doc_id", "p_good", "rate")
    tokens = queries.document_tokens(spark, folder).select("doc_id", "n_tokens")
    good, all_ = rated.join(tokens, "doc_id").agg(F.sum(F.col("n_tokens") * F.col("rate") * F.col("p_good")), F.sum(F.col("n_tokens") * F.col("rate"))).first()
    assert good / all_ == pytest.approx(queries.QUALITY_TARGETS["good"], abs=0.005)


def test_any_white_space_separates_words(spark, documents):
    texts = ["a b\tc\nd\x0be\x0cf\rg", " \n a  a\r\n", "a\u00a0b c", "", None]
    got = mixing.measured(documents(enumerate(texts))).orderBy("doc_id").select("_words").collect()
    assert [r._words for r in got] == [7, 2, 2, 0, 0]


def test_pipeline_keeps_clean_documents(spark, tokenizers_dir):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.select("doc_id").exceptAll(before.select("doc_id")).isEmpty()
        assert name == "encoding" or docs.columns == columns
        docs = spark.createDataFrame(docs.toArrow()) if name != "encoding" else docs
    assert docs.count() > 0 and docs.where(~F.col("round_trip")).isEmpty()
