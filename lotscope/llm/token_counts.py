"""Token counts under a byte-pair vocabulary that drops white space.

Most words of a text are whole tokens.  Which strings of the vocabulary encode
alone as one token is proven once, before any text is read; words that match
one of them count one token each, and only the others are merged.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotscope.llm.common import slices

NO_MERGE = 1 << 31
#: Bytes of a part up to which looking through all ranks is quicker than a queue.
SCANNED = 64
#: Words and word parts whose counts a task remembers before it starts afresh.
REMEMBERED = 500_000


class Merges:
    """Merge ranks of a byte-pair vocabulary file, with its text normalisation."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        if model["type"] != "BPE" or any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "ignore_merges")):
            raise ValueError("only plain byte-pair vocabularies are supported")
        splitters = settings["pre_tokenizer"].get("pretokenizers", [])
        if [s["type"] for s in splitters] != ["Split", "ByteLevel"] or not splitters[0]["invert"] or splitters[1]["use_regex"]:
            raise ValueError("only vocabularies that keep what one pattern matches are supported")
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        letters = _byte_letters()
        self.byte = {c: b for b, c in enumerate(letters)}
        self.pattern = regex.compile(splitters[0]["pattern"]["Regex"])
        if self.split(" a b\n\nc ") != [b"a", b"b", b"c"]:
            raise ValueError("only vocabularies that drop white space are supported")
        self.specials = [t["content"] for t in settings["added_tokens"]]
        end = model["end_of_word_suffix"] or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        symbols = {s: i for i, s in enumerate(model["vocab"])}
        self.width = len(symbols)
        self.ranks = {symbols[a] * self.width + symbols[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [symbols[a + b] for a, b in pairs]
        self.inner, self.last = [symbols[c] for c in letters], [symbols[c + end] for c in letters]
        words = (token.removesuffix(end) for token in model["vocab"] if token.endswith(end))
        self.whole = {part for word in words if word for part in [self._bytes(word)] if self.count(part) == 1}

    def split(self, text: str) -> list[bytes]:
        """Parts of a text that are encoded on their own."""
        plain = self.normalizer.normalize_str(text)
        if plain.isascii():
            return [part.encode() for part in self.pattern.findall(plain)]
        # Which other characters are letters depends on the Unicode version, so the tokenizer's own decides.
        return [self._bytes(part) for part, _ in self.splitter.pre_tokenize_str(plain)]

    def _bytes(self, letters: str) -> bytes:
        return bytes(map(self.byte.__getitem__, letters))

    def count(self, part: bytes) -> int:
        """Tokens of one part: the best-ranked pair merges first, the leftmost on a tie."""
        symbols = [self.inner[b] for b in part]
        symbols[-1] = self.last[part[-1]]
        width, rank_of = self.width, self.ranks.get
        ranks = [rank_of(a * width + b, NO_MERGE) for a, b in zip(symbols, symbols[1:])]
        if len(symbols) > SCANNED:
            return self._count_queued(symbols, ranks)
        while ranks and (best := min(ranks)) < NO_MERGE:
            i = ranks.index(best)
            symbols[i] = self.merged[best]
            del symbols[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(symbols[i - 1] * width + symbols[i], NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of(symbols[i] * width + symbols[i + 1], NO_MERGE)
        return len(symbols)

    def _count_queued(self, symbols: list[int], ranks: list[int]) -> int:
        """The same merges in the same order, with a queue instead of a search for the best rank."""
        size = left = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = [rank << 32 | i for i, rank in enumerate(ranks) if rank < NO_MERGE]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), 1 << 32)
            j = after[i]
            if symbols[i] < 0 or j == size or self.ranks.get(symbols[i] * self.width + symbols[j]) != rank:
                continue  # one of the two has merged since
            symbols[i], symbols[j], after[i] = self.merged[rank], -1, after[j]
            left -= 1
            if after[i] < size:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < size and (rank := self.ranks.get(symbols[a] * self.width + symbols[b])) is not None:
                    heapq.heappush(queue, rank << 32 | a)
        return left


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in prints else next(others)) for b in range(256)]


class _PartCounts(dict):
    """Tokens of each part seen; starts with the proven whole tokens."""

    def __init__(self, merges: Merges):
        super().__init__(dict.fromkeys(merges.whole, 1))
        self.merges = merges

    def __missing__(self, part: bytes) -> int:
        count = self.merges.count(part)
        if len(self) < REMEMBERED:
            self[part] = count
        return count


class _WordCounts(dict):
    """Tokens of each word between blanks, special strings included."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges, self.parts = merges, _PartCounts(merges)

    def __missing__(self, word: str) -> int:
        pieces, specials = [word], 0
        for special in self.merges.specials:
            pieces = [p for piece in pieces for p in piece.split(special)]
        if len(pieces) > 1:
            specials = len(pieces) - 1
        count = specials + sum(self.parts[part] for piece in pieces if piece for part in self.merges.split(piece))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count
        return count


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add ``name``: the number of tokens of each whole text, as a long.

    Counts equal those of the tokenizers library for the same file, without
    added begin or end marks; special strings inside a text count one token
    each, as they do there.  Null counts as empty text, which has no tokens.
    All other columns are kept; one called ``name`` is replaced.  The file is
    read on the driver only.
    """
    merges = docs.sparkSession.sparkContext.broadcast(Merges(tokenizer_file))  # grows with the vocabulary alone

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _WordCounts(merges.value)
        for batch in batches:
            found = [sum(map(words.__getitem__, t.replace("\n", " ").split(" "))) if t else 0
                     for part in slices(batch) for t in part.to_pylist()]
            yield pa.array(np.array(found, np.int64))

    return docs.withColumn(name, count.asNondeterministic()(F.col(text)))  # run once a text
