"""Token counts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable

import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from starforge.llm.text import map_texts

#: How byte-level vocabularies split text before merging: English endings, then letters, digits, signs and white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters outside blocks whose letters and digits have long been fixed. What newer Unicode versions add elsewhere is
#: a letter to one library and a sign to another, so texts with such characters are split by the vocabulary's own library.
UNSETTLED = r"[^\x00-\u052F\u1E00-\u206F\u3040-\u9FFF]"
#: Piece lengths a task remembers; the memory is emptied when full.
REMEMBERED_PIECES = 400_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class MergeTable:
    """Ranked merges of a byte-level vocabulary: (left symbol, right symbol) -> (rank, merged symbol)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        ids = spec["model"]["vocab"]
        self.first = [ids[letter] for _, letter in sorted(byte_letters().items())]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.added = [t["content"] for t in spec.get("added_tokens", [])]


def merged_length(piece: bytes, table: MergeTable) -> int:
    """Symbols left of ``piece`` after all merges: its bytes minus the merges done.

    Symbols form a linked list. A heap gives the adjacent pair of the lowest rank
    (leftmost first); entries whose pair has changed since are skipped. The time
    is n log n, also for very long pieces.
    """
    symbols = [table.first[b] for b in piece]
    merges, end = table.merges, len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(*found, i) for i in range(end - 1) if (found := merges.get((symbols[i], symbols[i + 1])))]
    heapq.heapify(heap)
    count = end
    while heap:
        rank, merged, left = heapq.heappop(heap)
        right = after[left]
        if symbols[left] < 0 or right >= end or merges.get((symbols[left], symbols[right])) != (rank, merged):
            continue
        symbols[left], symbols[right] = merged, -1
        after[left] = following = after[right]
        count -= 1
        if following < end:
            before[following] = left
            if found := merges.get((merged, symbols[following])):
                heapq.heappush(heap, (*found, left))
        if (previous := before[left]) >= 0 and (found := merges.get((symbols[previous], merged))):
            heapq.heappush(heap, (*found, previous))
    return count


class _Lengths(dict):
    """Merged length by piece, worked out when first asked for."""

    def __init__(self, table: MergeTable):
        super().__init__()
        self.table = table

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        length = merged_length(piece.encode(), self.table)
        if len(piece) < 64:
            self[piece] = length
        return length


def token_counter(table: MergeTable) -> Callable[[str], int]:
    """A function that counts a text's tokens; every added token inside a text counts as one."""
    lengths, pattern, unsettled = _Lengths(table), regex.compile(PIECES), regex.compile(UNSETTLED)
    splitter = ByteLevel(add_prefix_space=False, use_regex=True)
    added = regex.compile("|".join(map(regex.escape, sorted(table.added, key=len, reverse=True)))) if table.added else None

    def pieces(text: str) -> list[str]:
        if unsettled.search(text):
            return [text[start:end] for _, (start, end) in splitter.pre_tokenize_str(text)]
        return pattern.findall(text)

    def count(text: str) -> int:
        parts = added.split(text) if added else [text]
        return len(parts) - 1 + sum(sum(map(lengths.__getitem__, pieces(part))) for part in parts)

    return count


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) for every row of ``docs``.

    ``tokenizer_file`` is a byte-level byte-pair vocabulary in the JSON form of the
    ``tokenizers`` library, readable on the driver. Null texts count as empty (0
    tokens); repeated rows are counted each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def make() -> Callable[[str], tuple]:
        count = token_counter(MergeTable(shared.value))

        def row(text: str) -> tuple:
            n = count(text)
            return len(text.encode()), n, n > limit

        return row

    return map_texts(docs.select("doc_id", "text"), "n_bytes long,n_tokens long,over_limit boolean", make)
