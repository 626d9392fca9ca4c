"""Group spelling variants: words that differ by one letter, found with an FM-index searched from both ends."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize

LEAST_LENGTH = 7
#: Code points of the words in one index. Words are dealt over as many indexes as this takes.
INDEX_CHARS = 1 << 18
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(doc_id: Column, text: Column, misprint_every: int | None = None) -> Column:
    """The words of at least ``LEAST_LENGTH`` letters in a text, repeats included, A-Z in lower case.

    With ``misprint_every`` a word loses one letter wherever that number divides the
    CRC-32 h of "doc_id:word"; h also picks the letter. This gives a clean text
    misprints of known origin.
    """
    runs = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(r"[A-Za-zÀ-ÿ]{%d,}" % LEAST_LENGTH), F.lit(0))
    if misprint_every is None:
        return runs

    def misprint(word: Column) -> Column:
        h = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), word).cast("binary"))
        at = (h % F.char_length(word)).cast("int")
        shorter = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.char_length(word)))
        return F.when(h % misprint_every == 0, shorter).otherwise(word)

    return F.transform(runs, misprint)


def vocabulary(words: DataFrame, least_count: int = 2) -> DataFrame:
    """(word, n) for all words that occur ``least_count`` times or more; ``words`` has one array of words a row."""
    every = words.select(F.explode(words.columns[0]).alias("word")).where(F.char_length("word") >= LEAST_LENGTH)
    return every.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class WordIndex:
    """FM-index of distinct words, each between delimiters, that are searched from their last letter to their first."""

    def __init__(self, words: list[str]):
        """``words`` must be sorted; a word's number is its place."""
        joined = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letters, self.text = np.unique(joined, return_inverse=True)
        size, self.begin = len(joined), np.flatnonzero(self.text == 0)[:-1] + 1
        #: Delimiters end what is compared; equal rests keep the order of their words.
        to_end = np.append(self.begin[1:], size) - 1
        left = to_end[np.cumsum(self.text == 0).clip(1, len(words)) - 1] - np.arange(size)
        left[self.text == 0] = 0
        rank, span = self.text.astype(np.int64), 1
        while span <= left.max(initial=0):
            after = np.zeros(size, dtype=np.int64)
            after[:-span] = rank[span:]
            after[left < span] = 0
            rank = np.unique(rank * (size + 1) + after, return_inverse=True)[1]
            span *= 2
        before = self.text[np.argsort(rank, kind="stable") - 1]
        counts = np.zeros((size + 1, len(letters)), dtype=np.int32)
        counts[np.arange(1, size + 1), before] = 1
        np.cumsum(counts, axis=0, out=counts)
        counts += np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=len(letters)))[:-1]]).astype(np.int32)
        #: ranks[i, c]: where the i-th suffix would stand with the letter c before it.
        self.ranks = counts

    def one_letter_off(self, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word, other) that differ by one letter, none in the last ``exact`` letters of the asked word."""
        if not len(asked):
            return asked, asked
        last = np.append(self.begin[1:], len(self.text))[asked] - 2
        at, low, high = last.copy(), np.zeros(len(asked), dtype=np.int64), np.full(len(asked), len(self.begin) + 1)
        for done in range(exact.max()):
            go = np.flatnonzero(exact > done)
            letter = self.text[at[go]]
            low[go], high[go] = self.ranks[low[go], letter], self.ranks[high[go], letter]
            at[go] -= 1
        word, off = asked, []
        while len(word):
            lows, highs, letter = self.ranks[low], self.ranks[high], self.text[at]
            here = np.arange(len(word))
            other = highs > lows
            other[:, 0] = other[here, letter] = False
            row, c = np.nonzero(other)
            off.append((word[row], at[row], lows[row, c], highs[row, c]))  # a letter more
            row, c = row[letter[row] > 0], c[letter[row] > 0]
            off.append((word[row], at[row] - 1, lows[row, c], highs[row, c]))  # another letter
            row = np.flatnonzero((letter > 0) & (self.text[at - 1] != letter))
            off.append((word[row], at[row] - 1, low[row], high[row]))  # a letter less; of equal ones the first
            low, high = lows[here, letter], highs[here, letter]
            going = letter > 0
            word, at, low, high = word[going], at[going] - 1, low[going], high[going]
        word, at, low, high = (np.concatenate(c) for c in zip(*off))
        found = []
        while len(word):
            letter = self.text[at]
            low, high = self.ranks[low, letter], self.ranks[high, letter]
            ended = (high > low) & (letter == 0)
            found.append((word[ended], low[ended] - 1))  # the last delimiter, read before the first, comes before all
            going = (high > low) & (letter > 0)
            word, at, low, high = word[going], at[going] - 1, low[going], high[going]
        return tuple(np.concatenate(c) for c in zip(*found))


def _search(shard: pd.DataFrame) -> pd.DataFrame:
    """Near words of all asked words in a shard; ``spelled`` is the word as read towards the half that must match."""
    best = shard.groupby("spelled", sort=False).agg(n=("n", "first"), exact=("exact", "max"), backward=("backward", "first"))
    best = best.loc[sorted(best.index)]
    index = WordIndex(best.index.to_list())
    exact = best["exact"].to_numpy()
    word, other = index.one_letter_off(np.flatnonzero(exact), exact[exact > 0])
    turned = np.where(best["backward"], best.index.str[::-1], best.index)
    return pd.DataFrame({"word": turned[word], "near": turned[other], "near_n": best["n"].to_numpy()[other]})


def near_words(words: DataFrame, index_chars: int = INDEX_CHARS) -> DataFrame:
    """All pairs (word, near, near_n) of ``words`` (word, n) that differ by one inserted, deleted or replaced letter.

    With one letter off, one half of a word is intact. Words that end in the same half
    meet in one FM-index and are searched from their end; words that begin with the same
    half meet in another, where all are spelled backwards. The search matches the intact
    half exactly and goes on over the other half allowing one error. A half shared by
    more words than fit one index has them dealt over parts, and every part asks every other.
    """
    length = F.char_length("word")
    halves = []
    for backward in (False, True):
        spelled = F.reverse("word") if backward else F.col("word")
        own = F.floor(length / 2) if backward else F.ceil(length / 2)
        # A word with a letter more or less has a half of the own length, or of one letter more or less.
        other = F.floor((length + 1) / 2) if backward else F.ceil((length + 1) / 2)
        other = F.when(other == own, F.floor((length - 1) / 2) if backward else F.ceil((length - 1) / 2)).otherwise(other)
        for size, exact in ((own, own), (other, F.lit(0))):
            half = F.right(spelled, size.cast("int"))
            halves.append(F.struct(spelled.alias("spelled"), F.lit(backward).alias("backward"), half.alias("half"), exact.cast("int").alias("exact")))
    placed = words.select("word", "n", F.inline(F.array(*halves))).drop("word")
    total = words.agg(F.sum(length)).first()[0] or 0
    shards = max(1, int(4 * total // index_chars))
    hot = placed.groupBy("backward", "half").agg(F.sum(F.char_length("spelled")).alias("chars")).where(F.col("chars") > index_chars)
    hot = hot.select("backward", "half", F.ceil(F.col("chars") / index_chars).cast("int").alias("parts"))
    dealt = placed.join(hot, ["backward", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own, every = F.pmod(F.xxhash64("spelled"), "parts").cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    copy = lambda asking, held, exact: F.struct(F.array(asking, held).alias("part"), exact.alias("exact"))
    asking = F.filter(F.transform(every, lambda p: copy(own, p, F.col("exact"))), lambda c: c["exact"] > 0)
    held = F.transform(every, lambda p: copy(p, own, F.lit(0)))
    copies = F.when(F.col("parts") == 1, F.array(copy(own, own, F.col("exact")))).otherwise(F.concat(asking, held))
    dealt = dealt.select("spelled", "backward", "half", "n", "parts", F.inline(copies))
    shard = F.when(F.col("parts") > 1, F.xxhash64("backward", "half", "part")).otherwise(F.pmod(F.xxhash64("half"), F.lit(shards)))
    dealt = dealt.select("spelled", "backward", "exact", "n", shard.alias("shard"))
    return dealt.groupBy("shard", "backward").applyInPandas(_search, "word string,near string,near_n long").distinct()


def spelling_variants(words: DataFrame, times: int = 10, index_chars: int = INDEX_CHARS) -> DataFrame:
    """Per word of ``words`` (word, n): form, root, n, n_near and form_n.

    ``n_near`` counts the words one letter away. ``form`` is the commonest of them (of
    equals the first by code point) if it is at least ``times`` times as common as the
    word, else null; ``form_n`` is its count. ``root`` is where following forms ends, the
    word itself without a form. Words must be distinct and not null; an empty table gives
    no rows.
    """
    words = materialize(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words, index_chars).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= F.lit(times) * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    grouped = materialize(joined, "forms")
    # Counts grow by ``times`` from form to form, so chains are short; each round doubles the stretch walked.
    roots = grouped.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return grouped.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def misspelled_words(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of ``docs`` (doc_id, text), every 31st of which is given a misprint.

    Null texts have no words; repeated rows count each.
    """
    return spelling_variants(vocabulary(docs.select(words_of(F.col("doc_id"), F.col("text"), misprint_every=31).alias("words"))))
