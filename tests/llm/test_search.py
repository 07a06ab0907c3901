"""Exact searches and token alignment against brute force, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartwatch.llm import alignment, inner_products, lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def best_products(vectors: dict[int, list], asked: list[int], k: int) -> set[tuple]:
    found = set()
    for q in asked:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("size", [1 << 13, 40])
@pytest.mark.parametrize("scale", [60, 1 << 27])
def test_largest_products_equal_all_pairs(spark, monkeypatch, size, scale):
    monkeypatch.setattr(inner_products, "BLOCK_ROWS", size)
    monkeypatch.setattr(inner_products, "QUERY_ROWS", size)
    rng = np.random.default_rng(2)
    lengths = rng.choice([1, 1, 1, 5], 700)[:, None]
    numbers = (rng.normal(size=(700, 9)) * scale * lengths).astype(int)
    numbers[100:220] = numbers[100]
    numbers[300] = 0
    vectors = {i: v.tolist() for i, v in enumerate(numbers)}
    odd = [(1000, None), (1010, [None] * 9), (1020, [1, 2]), (None, [9] * 9), (7, [-(10**10)] * 9)]
    table = spark.createDataFrame([*vectors.items(), *odd, (10, vectors[10])], "vec_id BIGINT, vector ARRAY<BIGINT>")
    got = inner_products.largest_products(table, F.col("vec_id") % 10 == 0, k=6)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in got.collect()} == best_products(vectors, [*range(0, 700, 10)], 6)
    few = inner_products.largest_products(table.where("vec_id < 3"), F.lit(True), k=6)
    assert {tuple(r) for r in few.collect()} == best_products({i: vectors[i] for i in range(3)}, [0, 1, 2], 6)
    assert inner_products.largest_products(table.limit(0), F.lit(True)).count() == 0
    assert inner_products.largest_products(table.where("vec_id = 1000"), F.lit(True)).count() == 0


def ranked(docs: list[tuple], items: dict, k: int = 10) -> set[tuple]:
    terms = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in docs if i is not None}
    terms = {i: c for i, c in terms.items() if c}
    count, total = len(terms), sum(sum(c.values()) for c in terms.values())
    held = Counter(t for c in terms.values() for t in c)
    found = set()
    for item, text in items.items():
        scores = []
        for i, own in terms.items():
            m = 10 + 90 * sum(own.values()) * count // total
            weigh = lambda t: math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1)))
            score = sum(weigh(t) * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m)) for t in set(TERM.findall((text or "").translate(LOWER))) if own[t])
            if score > 0:
                scores.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("together", [1 << 20, 50])
def test_ranked_documents_equal_scoring_all(spark, documents, monkeypatch, together):
    monkeypatch.setattr(lexical, "ITEM_TERMS", together)
    rng = random.Random(8)
    words = [f"{rng.choice(('w', 'W', 'é', '漢'))}{int(rng.paretovariate(0.6)) % 500}" for _ in range(4000)]
    text = lambda n: "".join(rng.choice(words) + rng.choice((" ", "-", "\n", ", ")) for _ in range(rng.randint(0, n)))
    docs = [(i, text(rng.choice((5, 60, 400)))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(90)] + [(2000, None), (2001, ""), (2002, "?! --"), (None, docs[5][1]), (2003, "w1 " * 50_000)]
    items = {i: text(40) for i in range(12)} | {20: None, 21: " ", 22: "nowhere", 23: docs[5][1], None: "w1 w2"}
    asked = spark.createDataFrame([*items.items(), (23, docs[5][1])], "item_id BIGINT, text STRING")
    got = lexical.search(documents(docs), asked)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == ranked(docs, items)
    assert lexical.search(documents([]), asked).count() == 0
    assert lexical.search(documents(docs), asked.limit(0)).count() == 0


def test_joint_maxima_bound_two_terms_together(spark, documents):
    # the two terms never meet, so together they add no more than the larger of them
    rows = documents([(i, "left a" if i % 2 else "right b") for i in range(20)])
    batch = rows.select("doc_id", F.lit(2).cast("bigint").alias("n"), F.array(F.when(F.col("doc_id") % 2 == 0, 1).otherwise(0)).alias("terms"), F.array(F.lit(1)).alias("counts"))
    block = lexical.Block(batch.toArrow().combine_chunks().to_batches()[0], np.array([700, 700]), 20, 40)
    one, other, both = (block.joint_maximum(p) for p in ((0,), (1,), (0, 1)))
    assert one == other == both > 0


def expected_alignment(texts: dict[int, str | None], byte_level: str, pieces: str) -> dict[int, tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
    a_side.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    piece = lambda i: bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()
    found, counts = {}, Counter()
    for i, text in texts.items():
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes, b_bytes = [bytes(alphabet[c] for c in a_side.id_to_token(t)) for t in a], [piece(t) for t in b]
        if not text or b"".join(a_bytes) != b" " + text.encode() or b"".join(b_bytes) != b" " + text.encode():
            found[i] = ([], [], [], [])
            continue
        spans = []
        for tokens in (a_bytes, b_bytes):
            ends = np.cumsum([len(t) for t in tokens]).tolist()
            spans.append([*zip([0, *ends], ends)])
        links, j = [], 0
        for x, (start, end) in zip(a, spans[0]):
            while spans[1][j][1] <= start:
                j += 1
            k = j
            while k < len(b) and spans[1][k][0] < end:
                links.append((x, b[k]))
                k += 1
        groups, own = [], ([], [])
        a_ends, b_ends = ({e: t for (_, e), t in zip(s, ids)} for s, ids in zip(spans, (a, b)))
        for end in sorted({*a_ends, *b_ends}):
            for ends, side in ((a_ends, own[0]), (b_ends, own[1])):
                if end in ends:
                    side.append(str(ends[end]))
            if end in a_ends and end in b_ends:
                groups.append("|".join(map(",".join, own)))
                own = ([], [])
        found[i] = (a, b, groups, links)
        counts.update(links)
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    return {i: (len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links), ";".join(groups)) for i, (a, b, groups, links) in found.items()}


@pytest.mark.parametrize("segment", [1 << 17, 64])
def test_alignment_equals_token_by_token(documents, tokenizers_dir, monkeypatch, segment):
    monkeypatch.setattr(alignment, "SEGMENT_PAIRS", segment)
    monkeypatch.setattr(alignment, "PASS_PAIRS", 4 * segment)
    monkeypatch.setattr(alignment, "HELD_PAIRS", 16 * segment)
    rng = random.Random(3)
    pieces = ["a", "the", "tion", " ", "  ", "\n", "'s", "1", "½", "é", "漢字", "🙂", "!", "<|endoftext|>", "<s>", "▁", " house", "\0"]
    texts = dict(enumerate([None, "", " ", "x", "x", "ab" * 20_000, "a▁b", *("".join(rng.choice(pieces) for _ in range(rng.randint(0, 30))) for _ in range(200))]))
    paths = [os.path.join(tokenizers_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = {r[0]: tuple(r[1:]) for r in alignment.align(documents(texts.items()), *paths).collect()}
    assert got == expected_alignment(texts, *paths)
    assert alignment.align(documents([]), *paths).count() == 0


def test_every_key_has_a_slot_of_its_own():
    keys = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 5000)
    slots = alignment.PerfectHash.of(keys)
    assert sorted(slots(keys).tolist()) == [*range(5000)]
    assert slots(np.zeros(0, np.int64)).tolist() == [] and alignment.PerfectHash.of(keys[:0])(keys[:2]).tolist() == [-1, -1]
