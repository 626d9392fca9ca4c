"""Corpus operators against plain Python versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.llm import decontamination, licenses, mixing, pii, simhash, substring_dedup, suffix_dedup, tokens, topk, toxicity
from starforge.llm.reference_blocks import blocks_of
from starforge.llm.text import WORD

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, start int"


def table(spark, texts, sources=None):
    """Documents with columns whose names the operators use themselves; texts may be null."""
    rows = [(i, t, None, (sources or ["a"] * len(texts))[i], None, None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Random words with shared passages, copies, and null, empty, blank, one-word and long texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    passage = [word() for _ in range(80)]
    out = [None, "", " \n\t ", "one", "x" * 5000, "ab " * 3000]
    for i in range(40):
        words = [word() for _ in range(rng.randint(1, 150))]
        if i % 3 == 0:
            cut = rng.randint(0, 25)
            words[len(words) // 2 : len(words) // 2] = passage[cut:]
        out.append(" ".join(words))
    return out + out[8:14] + [out[9] + " more"]


def test_repeated_passages_match_a_window_by_window_search(spark, texts):
    got = {r["doc_id"]: r for r in substring_dedup.kept_text_digests(table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {p for k, w in enumerate(windows) if w in seen for p in range(k, k + 50)}
        seen.update(windows)
        kept = b" ".join(w for p, w in enumerate(words) if p not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_sha256"]) == (len(words), len(gone), hashlib.sha256(kept).hexdigest())


def test_factors_name_an_earlier_place_with_the_same_words(spark, texts):
    words = [(t or "").split() for t in texts]
    n = 0
    for r in substring_dedup.remove_repeated_passages(table(spark, texts)).collect():
        last = 0
        for start, end, source, source_start in r["factors"]:
            assert source < r["doc_id"] and last <= start < end
            assert words[r["doc_id"]][start:end] == words[source][source_start : source_start + end - start]
            last, n = end, n + 1
        assert r["n_removed"] == sum(f["end"] - f["start"] for f in r["factors"])
    assert n > 10


def test_factors_are_greedy():
    run = lambda start, starts, source, source_start: {"start": start, "starts": starts, "first": source, "first_start": source_start}
    found = [run(10, 1, 3, 0), run(11, 5, 3, 1), run(12, 1, 1, 40), run(14, 20, 2, 70), run(90, 1, 1, 0)]
    assert substring_dedup.parse(found, 10) == [(10, 25, 3, 0), (25, 43, 2, 81), (90, 100, 1, 0)]
    assert substring_dedup.parse([], 10) == []


def test_repeated_bytes_match_a_window_by_window_search(spark, texts):
    got = {r["doc_id"]: r for r in suffix_dedup.kept_bytes_digests(table(spark, texts)).collect()}
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[k : k + 200] for d in data for k in range(len(d) - 199))
    for i, d in enumerate(data):
        gone = {p for k in range(len(d) - 199) if starts[d[k : k + 200]] > 1 for p in range(k, k + 200)}
        kept = bytes(b for p, b in enumerate(d) if p not in gone)
        spans = sum(p - 1 not in gone for p in gone)
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(d), len(gone), spans)
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_blocks_of_long_texts_cover_every_start_once():
    values = np.random.default_rng(0).integers(0, 2**64, 1_200_000, dtype=np.uint64)
    starts = np.concatenate([np.stack([first, count]) for _, _, first, count, _ in blocks_of(values, 50, 8)], axis=1)
    assert starts[0][0] == 0 and (starts[0][1:] == (starts[0] + starts[1])[:-1]).all()
    assert starts[0][-1] + starts[1][-1] == len(values) - 49


def test_mix_meets_targets_and_limits(spark, texts):
    sources = [[None, "b", "a", "Z"][min(i % 7, 3)] for i in range(len(texts))]
    docs = table(spark, texts, sources)
    rows = mixing.mix(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs.repartition(7)).collect()))
    sizes = [len(re.findall(WORD, t or "")) for t in texts]
    assert {r["doc_id"]: r["size"] for r in rows} == dict(enumerate(sizes))
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    by_source = {s: [r for r in rows if sources[r["doc_id"]] == s] for s in ("Z", "a", "b", None)}
    targets = {s: v[0]["target"] for s, v in by_source.items()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes))
    free = {s: targets[s] / w for (s, w) in zip(("Z", "a", "b", None), (3, 1, 2, 3)) if targets[s] < 2 * by_source[s][0]["source_size"]}
    assert max(free.values()) == pytest.approx(min(free.values()))
    for s, v in by_source.items():
        assert abs(sum(r["taken"] for r in v) - targets[s]) <= 0.5
        assert sum(r["size"] for r in v) == v[0]["source_size"]


def test_near_duplicate_groups_match_all_pairs(spark, texts):
    near = [t.replace(t.split()[0], "changed", 1) for t in texts[10:40:4]]
    docs = table(spark, texts + near)
    rows = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: int(r["fingerprint"], 16) for i, r in rows.items()}
    words = texts[7].encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))]
    assert prints[7] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert prints[0] == prints[1] == prints[2] == 0
    root = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    assert {i: r["component_id"] for i, r in rows.items()} == root


def test_links_join_chains_and_many_alike_without_pairing_them(spark):
    rng = random.Random(1)
    base = rng.getrandbits(64)
    chain = [base ^ ((1 << i) - 1) for i in range(0, 40, 2)]
    star = [rng.getrandbits(64)]
    star += [star[0] ^ (1 << i) for i in range(64)]
    prints = spark.createDataFrame([((v ^ (1 << 63)) - (1 << 63),) for v in {*chain, *star}], "bits long")
    links = simhash.close_links(prints)
    groups = simhash.connected_components(links).groupBy("component").count()
    assert sorted(r["count"] for r in groups.collect()) == [len(chain), len(star)]
    near = [base & ~0xFFFF | rng.getrandbits(16) for _ in range(3000)] + [base & ~(0xFF << 40) | b << 40 for b in range(256)]
    prints = spark.createDataFrame([((v ^ (1 << 63)) - (1 << 63),) for v in {*near}], "bits long")
    assert simhash.close_links(prints).count() <= 28 * len(set(near))


def test_posting_lists_are_never_broadcast(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("bits"))
    plan = simhash.close_links(prints)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_benchmark_passages_are_found_with_replaced_words(spark, texts):
    rng = random.Random(2)
    items = [[f"w{rng.randint(0, 500)}" for _ in range(n)] for n in (15, 30, 60)]
    changed = [w if k % 8 else "other" for k, w in enumerate(items[1])]
    docs = table(spark, [*texts, *[f"{t or ''} {' '.join(i)}. End" for t, i in zip(texts[5:], [items[0], changed, items[2]])]])
    benchmark = spark.createDataFrame([*[(i, " ".join(w).upper()) for i, w in enumerate(items)], (7, None), (8, "too short"), (0, " ".join(items[0]).upper())], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r["doc_id"] - len(texts), r["item_id"]) for r in found} == {(0, 0), (1, 1), (2, 2)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(texts)
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_benchmark_overlaps_match_laying_every_item_on_every_document(spark):
    rng = random.Random(12)
    items = [[f"w{rng.randint(0, 300)}" for _ in range(40)] for _ in range(12)]
    docs = []
    for i in range(60):
        quote = items[i % 12][: rng.choice((12, 13, 16, 25, 40))]
        quote = [w if rng.random() > (i % 3) / 12 else "other" for w in quote]
        docs.append([f"w{rng.randint(0, 300)}" for _ in range(rng.randint(0, 30))] + quote + ["end"])
    got = decontamination.benchmark_overlaps(table(spark, [" ".join(d) for d in docs]), spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id int, text string"))
    want = set()
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            for shift in range(-40, len(doc)):
                equal = [0 <= k + shift < len(doc) and doc[k + shift] == w for k, w in enumerate(item)]
                if any(sum(equal[k : k + 20]) >= 16 for k in range(21)) or any(all(equal[k : k + 13]) for k in range(28)):
                    want.add((d, i))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want and len(want) > 25


def test_a_passage_of_many_items_and_documents_is_read_in_parts(spark):
    rng = random.Random(13)
    word = lambda: f"w{rng.randint(0, 10**6)}"
    shared = " ".join(word() for _ in range(20))
    items = spark.createDataFrame([(i if i else None, f"{shared} {word()} {word()}") for i in range(150)], "item_id long, text string")
    docs = [(i if i > 2 else None, f"{word()} {shared} {word()}") for i in range(40)] + [(None, "a clean text without an id"), (None, None), (5, "the same id, clean")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    assert decontamination.benchmark_overlaps(docs, items).count() == 150 * 40
    assert sorted(r["text"] or "" for r in decontamination.drop_contaminated(docs, items).collect()) == ["", "a clean text without an id", "the same id, clean"]


def test_search_matches_brute_force_with_copies_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(300, 8)) / 3]
    vectors[50:90] = [vectors[40]] * 40
    vectors[3], vectors[20], vectors[25], vectors[60] = None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8
    docs = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    exact = {i: np.floor(64 * np.array(v, dtype=np.float32).astype(float)).astype(int) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all()}
    want = []
    for q in (i for i in exact if i % 20 == 0):
        ranked = sorted((-int(exact[q] @ v), i) for i, v in exact.items() if i != q)[:20]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked)]
    assert sorted(tuple(r)[:4] for r in topk.nearest_by_product(docs).collect()) == sorted(want)
    assert topk.nearest_by_product(docs.limit(0)).count() == 0


def test_search_skips_most_rings_of_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "SLOT", 32)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 8))
    centres *= 8 / np.linalg.norm(centres, axis=1)[:, None]
    vectors = np.floor(64 * (centres[np.arange(2001) % 19] + rng.normal(size=(2001, 8)) / 20)) / 64
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = topk.nearest_by_product(docs, k=5).collect()
    whole = np.floor(64 * vectors).astype(int)
    want = []
    for q in range(0, 2001, 20):
        ranked = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked)]
    assert sorted(tuple(r)[:4] for r in rows) == sorted(want)
    compared = {r["query_id"]: r["n_compared"] for r in rows}
    assert np.mean(list(compared.values())) < 0.4 * len(vectors)


def reference_spans(text):
    """Pattern spans by the plain patterns, without retries after a match that fails its check."""
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            doubled = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and doubled % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in plain.items() for m in re.finditer(p, text) if valid(k, m[0]))


def test_personal_data_spans_match_the_plain_patterns(spark):
    # made-up addresses and numbers; random strings of the characters that matter give the odd cases
    rng = random.Random(4)
    made = ["a@b.c+x@d.e", "é 4111 1111 1111 1111 x", "4111-1111-1111-1111-", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "000255.1.1.1", "+1 (212) 555-0100 .", "a@b", None, "", "1" * 3000, "a" * 3000 + "@", "+1" + " " * 2000]
    made += ["".join(rng.choices(alphabet, k=60)) for alphabet in ("ab@.+- 1", "0123456789 -", "12. ", "+1 ().-a", "4 -1+@.𝒳") for _ in range(60)]
    docs = table(spark, made)
    got = {r["doc_id"]: r for r in pii.report_personal_data(docs).collect()}
    for i, text in enumerate(made):
        want = reference_spans(text or "")
        assert got[i]["base_sha256"] == hashlib.sha256(want.encode()).hexdigest(), text
        assert got[i]["n_ip"] == want.count("ip:") and got[i]["spans"].startswith(want)


def test_words_that_give_a_person_away_are_removed_and_common_ones_stay(spark):
    # made-up people: one word appears only beside one address
    texts = [f"write to zorblax the smith at ann@example.com on day {'abc'[i]}" for i in range(3)]
    texts += [f"write to the office at bob{i}@example.com on any day" for i in range(5)] + [None, "", "the day"]
    docs = table(spark, texts)
    cleaned = {r["doc_id"]: r["text"] for r in pii.remove_personal_data(docs).collect()}
    assert cleaned[0] == "write to [term] the [term] at [email] on day a"
    assert cleaned[3] == "write to the office at [email] on any day"
    assert (cleaned[8], cleaned[9], cleaned[10]) == (None, "", "the day")
    assert pii.remove_personal_data(docs).columns == docs.columns


def test_words_that_give_a_person_away_are_removed_in_the_whole_text(spark):
    # made-up people: the name stands far from the address, and more than once
    far = " the office is open on any day" * 10
    texts = [f"Zorblax wrote.{far} ann@example.com{far} ask zorblax, not zorblaxes{i}" for i in range(3)]
    docs = table(spark, texts + [f"{far} bob{i}@example.com wrote, not ask" for i in range(5)])
    cleaned = {r["doc_id"]: r["text"] for r in pii.remove_personal_data(docs).collect()}
    assert cleaned[0] == f"[term] wrote.{far} [email]{far} ask [term], not zorblaxes0"
    assert cleaned[3] == f"{far} [email] wrote, not ask"


def test_texts_full_of_addresses_are_cleaned_whole(spark):
    # made-up addresses, more than fit one chunk, some overlapping a number that looks like a card
    parts = [f"é{i} a{i}@example.com" if i % 5 else f"4111111111111111@example{i}.com,+1 650 555 {i:04}" for i in range(700)]
    docs = table(spark, ["; ".join(parts), "; ".join(parts[:65]), None])
    rows = {r["doc_id"]: r for r in pii.personal_spans(docs).collect()}
    cleaned = {r["doc_id"]: r["text"] for r in pii.remove_personal_data(docs).collect()}
    for i, text in enumerate(["; ".join(parts), "; ".join(parts[:65])]):
        spans = sorted((s["start"], s["end"], s["kind"]) for s in rows[i]["spans"])
        assert all(text[s["start"] : s["end"]] == s["value"] for s in rows[i]["spans"]) and len(spans) > len(text) / 30
        out, at = "", 0
        for start, end, kind in spans:
            if start >= at:
                out += f"{text[at:start]}[{kind}]"
            at = max(at, end)
        assert cleaned[i] == out + text[at:]


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="needs the vocabulary files")
class TestTokens:
    def test_counts_equal_the_library(self, spark, texts):
        tokenizers = pytest.importorskip("tokenizers")
        library = tokenizers.Tokenizer.from_file(TOKENIZER)
        odd = ["a<|endoftext|> b", "<|endoftext|><|endoftext|>", "don't  stop  \x1c\x85 now \n\n ", "日本語 ١٢٣ 😀👍🏽", "'S 'll", " " * 500]
        docs = table(spark, texts + odd)
        for r in tokens.token_counts(docs, TOKENIZER).collect():
            text = (texts + odd)[r["doc_id"]] or ""
            n = len(library.encode(text, add_special_tokens=False).ids)
            assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 1024), text[:80]

    def test_any_text_counts_as_in_the_library(self):
        tokenizers = pytest.importorskip("tokenizers")
        library = tokenizers.Tokenizer.from_file(TOKENIZER)
        count = tokens.token_counter(tokens.MergeTable(open(TOKENIZER, encoding="utf-8").read()))

        @settings(max_examples=400, deadline=None)
        @given(st.text(alphabet=st.characters(exclude_categories=["Cs"]), max_size=40))
        def check(text):
            assert count(text) == len(library.encode(text, add_special_tokens=False).ids)

        check()
        for newer in "a\u088fb", "x \ua7ce1", "\u0558\U0001e6c0 ":
            assert count(newer) == len(library.encode(newer, add_special_tokens=False).ids)


def test_license_phrases_match_a_word_by_word_search(spark):
    notice = "Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software"
    texts = ["Released under the MIT License.", "cc-by CC BY; gnu General\nPublic License", "mit licenses", "apache éLicense apache license", None, "", "mit", notice, "a permission is granted", "apache license"]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        places = [(k, x) for p, x in (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit")) for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        at = [k for k, _ in places]
        row = got[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert row["base_labels"] == ",".join(sorted({x for _, x in places}))
    assert got[7]["labels"] == "mit" and got[8]["labels"] == ""


def test_license_notices_match_a_search_of_every_stretch(spark):
    rng = random.Random(8)
    notice = "you may not use this file except in compliance with the license".split()
    scattered = "you may x may not x not use x use this x this file x file except x except in x in compliance x compliance with x with the x the license"
    texts = [None, "", scattered, " ".join(notice), "\n// ".join(notice).upper()]
    for _ in range(60):
        words = list(notice)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choice([[], ["other"], [words[at - 1]]])
        texts.append(" ".join(["before"] * rng.randint(0, 3) + words + ["after"]))
    whole = " ".join(f"term{i}" for i in range(150))
    extra = spark.createDataFrame([(whole, "own"), (None, "none")], "text string, label string")
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(table(spark, texts + [f"x {whole} y"]), extra).collect()}
    pairs = list(zip(notice, notice[1:]))

    def share(words):
        """The most pairs that stand at most two words after where a start of the notice would put them."""
        there = list(zip(words, words[1:]))
        places = lambda start, i: there[max(0, start + i) : max(0, start + i + 3)]
        return max((sum(p in places(s, i) for i, p in enumerate(pairs)) for s in range(-len(pairs), len(there))), default=0) / len(pairs)

    for i, text in enumerate(texts):
        assert ("apache" in got[i]) == (share((text or "").lower().replace("\n// ", " ").split()) >= 0.8), text
    assert got[2] == "" and got[len(texts)] == "own"


def test_toxicity_is_learned_from_labels_and_holds_on_unseen_texts(spark):
    # made-up texts; "vile" words mark the toxic ones
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    vile = ["vileword", "nastiness", "horribly"]
    texts = []
    for i in range(400):
        t = rng.choices(words, k=rng.randint(30, 120))
        for _ in range(6 if i % 4 == 0 else 0):
            t.insert(rng.randrange(len(t)), rng.choice(vile))
        texts.append(" ".join(t))
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(400, None), (999, 1)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, labels).collect()
    unseen = [r for r in rows if r["held_out"] and r["doc_id"] < 400]
    assert np.mean([r["predicted"] == int(r["doc_id"] % 4 == 0) for r in unseen]) >= 0.9
    assert len(rows) == 402 and all(0 <= r["score"] <= 1 for r in rows)
    none = toxicity.score_toxicity(docs, labels.limit(0)).collect()
    assert len(none) == 402


def test_toxic_words_that_are_each_rare_are_learned():
    # made-up texts; each of 60 made-up toxic words stands in about one toxic text of twenty
    rng = random.Random(7)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(5, 9)))
    words, vile = [word("abcdefghij") for _ in range(2000)], [word("klmnopqrst") for _ in range(60)]
    rows = []
    for i in range(1500):
        text = rng.choices(words, k=60) + (rng.sample(vile, 3) if i % 3 == 0 else [])
        rng.shuffle(text)
        rows.append((" ".join(text), int(i % 3 == 0)))
    score = toxicity.fit(rows[:1200]).scorer()
    assert np.mean([(score(t) >= 0.5) == y for t, y in rows[1200:]]) >= 0.9


def test_filters_keep_clean_rows_without_an_id_and_drop_repeated_rows(spark):
    rng = random.Random(8)
    clean = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(4)]
    rows = [(1, clean[0], "a"), (1, clean[0], "a"), (2, clean[0], "b"), (3, clean[1], "a"), (None, clean[2], None), (None, clean[3], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    once = sorted([rows[0], *rows[3:]], key=str)
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect()), key=str) == once
    labels = spark.createDataFrame([(3, 0)], "doc_id long, toxic int")
    assert sorted(map(tuple, toxicity.drop_toxic(docs, labels).collect()), key=str) == sorted(rows, key=str)
    mixed = mixing.mixed_documents(spark.createDataFrame(once, docs.schema), share=2.0).collect()
    assert sorted((r["text"], r["taken"]) for r in mixed) == sorted((t, 120) for t in clean)


def test_every_operator_takes_an_empty_table(spark):
    docs = table(spark, ["a"]).limit(0)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    for result in (
        substring_dedup.kept_text_digests(docs),
        suffix_dedup.kept_bytes_digests(docs),
        mixing.mix(docs),
        mixing.mixed_documents(docs),
        simhash.drop_near_duplicates(docs),
        pii.report_personal_data(docs),
        licenses.scan_licenses(docs),
        decontamination.drop_contaminated(docs, docs.withColumnRenamed("doc_id", "item_id")),
        toxicity.drop_toxic(docs, labels),
    ):
        assert result.count() == 0
