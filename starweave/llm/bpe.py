"""Byte-level BPE vocabularies and the merging of one piece of text."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass, field
from functools import cached_property
from heapq import heapify, heappop, heappush

import regex

#: The split pattern that byte-level BPE vocabularies of this file format are trained with.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Unicode white space as the split pattern's \s understands it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: White space with the run of other characters that follows it. The split pattern always starts anew where
#: white space follows another character, so these chunks can be split and merged one by one.
CHUNKS = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

_SHIFT = 20
_ID, _PLACE = (1 << _SHIFT) - 1, (1 << 2 * _SHIFT) - 1


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """``merges`` maps a pair of ids, packed as ``left << 20 | right``, to ``rank << 20 | merged id``."""

    merges: dict[int, int]
    byte_ids: list[int]
    token_bytes: list[bytes]
    special: dict[str, int]
    memos: dict[str, Memo] = field(default_factory=dict)  # kept while a worker process holds the broadcast vocabulary

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a ``tokenizers`` JSON file of a byte-level BPE model without prefix space."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pre, model = spec["pre_tokenizer"] or {}, spec["model"]
        odd = [t["content"] for t in spec["added_tokens"] if t["single_word"] or t["lstrip"] or t["rstrip"]]
        if pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec["normalizer"] or model.get("ignore_merges") or odd:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        names, ids = _byte_names(), model["vocab"]
        token_bytes = [b""] * (max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1)
        for name, i in ids.items():
            token_bytes[i] = bytes(names[c] for c in name)
        for t in spec["added_tokens"]:
            token_bytes[t["id"]] = t["content"].encode()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merges = {ids[a] << _SHIFT | ids[b]: rank << _SHIFT | ids[a + b] for rank, (a, b) in enumerate(pairs)}
        by_byte = {b: ids[c] for c, b in names.items()}
        return cls(merges, [by_byte[b] for b in range(256)], token_bytes, {t["content"]: t["id"] for t in spec["added_tokens"]})

    def memo(self, name: str, compute) -> Memo:
        """The worker's results for ``name`` so far, shared by the tasks it runs."""
        return self.memos.setdefault(name, Memo(compute))

    @cached_property
    def special_pattern(self) -> re.Pattern | None:
        """Matches a special token's text; longer ones first where several start at one place."""
        if not self.special:
            return None
        return re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def merge_pairs(ids: list[int], merges: dict[int, int]) -> int:
    """Merge adjacent symbols in ``ids``, always the lowest-ranked pair and the leftmost of equals.

    A heap holds the pairs and a linked list the symbols still there, so a
    piece of n symbols takes O(n log n) steps however long it is. Returns the
    number of merges; merged-away places in ``ids`` become -1.
    """
    n, get = len(ids), merges.get
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pair = [get(a << _SHIFT | b, 0) for a, b in zip(ids, ids[1:])]  # the merge open at each symbol, 0 for none
    pair.append(0)
    heap = [v >> _SHIFT << 2 * _SHIFT | i for i, v in enumerate(pair) if v]
    heapify(heap)
    done = 0
    while heap:
        entry = heappop(heap)
        i = entry & _PLACE
        v = pair[i]
        if not v or v >> _SHIFT != entry >> 2 * _SHIFT:
            continue  # one of the two has been merged since
        j = after[i]
        ids[i], ids[j], pair[j] = merged, _, _ = v & _ID, -1, 0
        done += 1
        after[i] = k = after[j]
        pair[i] = 0
        if k < n:
            before[k] = i
            if v := get(merged << _SHIFT | ids[k], 0):
                pair[i] = v
                heappush(heap, v >> _SHIFT << 2 * _SHIFT | i)
        if (h := before[i]) >= 0:
            pair[h] = v = get(ids[h] << _SHIFT | merged, 0)
            if v:
                heappush(heap, v >> _SHIFT << 2 * _SHIFT | h)
    return done


class Memo(dict):
    """Results of ``compute`` by text, with at most ``2 * most`` kept: those not used again for a while go first."""

    def __init__(self, compute, most: int = 250_000):
        super().__init__()
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
            if len(key) > 64:
                return value
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
