"""Spelling variants, Merkle manifest and vector near-duplicates against plain Python versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from starforge.llm import manifest, spelling, vector_dedup

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, n int, word string, tree int"


def one_letter_off(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_by_comparing(words: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in words if one_letter_off(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


@pytest.mark.parametrize("index_chars", [60, spelling.INDEX_CHARS])
def test_variants_match_a_comparison_of_all_words(spark, index_chars):
    """Small indexes make halves that many words share go over several parts."""
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(7, 9))): rng.choice([2, 3, 40, 500, 7000]) for _ in range(250)}
    words |= {"abababa" + "ab" * 700: 2, "abababa" + "ab" * 700 + "c": 30}
    got = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"), index_chars=index_chars).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == variants_by_comparing(words) and len(got) == len(words)


def test_misspelled_words_of_documents(spark):
    rng = random.Random(4)
    stems = ["Wonderful", "garçonnet", "wonderfol", "kitchen", "ÉCLAIRAGE", "tiny", "straÿenbahn"]
    texts = [None, "", "123 ... ", "a" * 4000] + [" ".join(rng.choices(stems, k=300)) + "-under_score" for _ in range(40)]
    texts += texts[5:7]
    rows = [(i, t, "en", None, None, 1, "x", 2) for i, t in enumerate(texts)]
    counts = Counter()
    for i, t, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i}:{word}".encode())
            counts[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 31 == 0 else word] += 1
    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    got = spelling.misspelled_words(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == variants_by_comparing(kept)
    assert spelling.misspelled_words(spark.createDataFrame([], DOCUMENTS)).collect() == []


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of digests, and each one's steps up as (digests before, digests after)."""
    where, steps = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for leaf, at in enumerate(where):
            run = runs[at // 8]
            steps[leaf].append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
        nodes, where = [sha(*r) for r in runs], [at // 8 for at in where]
    return nodes[0], steps


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_matches_a_tree_built_by_hand(spark, monkeypatch, levels):
    """Blocks of one level make several tiers of blocks out of few rows."""
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 1, "": 8, "de": 9, "en": 150, "é": 64, "fr": 65} | {f"x{i}": 1 for i in range(5)}
    rows, rng = [], random.Random(1)
    for lang, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "Some TEXT", "no capitals", "É only", "long " * 2000])
            rows.append((len(rows), text, lang, rng.choice([None, "s"]), rng.choice([None, 3]), 1, "x", 2))
    rng.shuffle(rows)
    got = {r["doc_id"]: r for r in manifest.tamper_check(spark.createDataFrame(rows, DOCUMENTS).repartition(5)).collect()}
    assert len(got) == len(rows)
    trees = {lang: sorted(r for r in rows if r[2] == lang) for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))}
    climbed = {lang: climb([leaf_of(r) for r in tree]) for lang, tree in trees.items()}
    root, upper = climb([subroot for subroot, _ in climbed.values()])
    for (lang, tree), last in zip(trees.items(), upper):
        for row, steps in zip(tree, climbed[lang][1]):
            path = steps + last
            changed = zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[1] is not None
            now = leaf_of((row[0], "".join(c.lower() if c.isascii() else c for c in row[1]), *row[2:])) if changed else leaf_of(row)
            for before, after in path:
                now = sha(before, now, after)
            want = (row[0], leaf_of(row), climbed[lang][0], root, sha(*[b + a for b, a in path]), now, now == root)
            assert tuple(got[row[0]]) == want


def test_manifest_of_repeated_rows_and_of_none(spark):
    row = (1, "Text", None, None, None, 1, "x", 2)
    got = manifest.tamper_check(spark.createDataFrame([row, row], DOCUMENTS)).collect()
    assert len(got) == 2 and got[0]["root"] == sha(leaf_of(row), leaf_of(row))
    assert manifest.tamper_check(spark.createDataFrame([], DOCUMENTS)).collect() == []


VECTORS = "vec_id long, embedding array<float>, label int, n int, first string, key int"


@pytest.mark.parametrize("slot,bucket", [(2048, 512), (16, 20)])
def test_vector_links_match_a_comparison_of_all_pairs(spark, monkeypatch, slot, bucket):
    """Small slots cut a group of near copies into parts; small buckets need several tables."""
    monkeypatch.setattr(vector_dedup, "SLOT", slot)
    monkeypatch.setattr(vector_dedup, "BUCKET", bucket)
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(24)
    near = centre + rng.standard_normal((70, 24)) * 0.25
    vectors = [*near, *near[:5], *rng.standard_normal((150, 24)), np.zeros(24), near[0] * 1e30]
    rows = [(i, [float(x) for x in v], 1 if i % 9 else 2, 1, "x", 2) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0, None], [float("nan")] * 24, [float("inf")] + [0.0] * 23, rows[1][1][:9]]
    rows += [(1000 + i, v, 1, 1, "x", 2) for i, v in enumerate(odd)] + [(2000, rows[1][1], None, 1, "x", 2)]
    got = {r["vec_id"]: tuple(r)[1:] for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    assert len(got) == len(rows)

    usable = {r[0]: (r[2], np.array(r[1], dtype=np.float32).astype(float)) for r in rows[: len(vectors)] if any(r[1])}
    links = {i: set() for i, *_ in rows}
    for i, (a, v) in usable.items():
        for j, (b, w) in usable.items():
            if i < j and a == b and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                links[i].add(j)
                links[j].add(i)
    found = sum(n for n, *_ in got.values()) / sum(map(len, links.values()))
    assert 0.99 <= found <= 1 and all(got[i][0] <= len(s) for i, s in links.items())
    for start in links:
        reached, todo = {start}, [start]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert got[start][1:] == (min(reached), start == min(reached))


def test_no_vectors(spark):
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], VECTORS)).collect() == []
