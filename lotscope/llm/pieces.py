"""Encoding and decoding with a SentencePiece byte-pair vocabulary.

Distinct words are encoded together.  Their symbols lie in one flat array; in
every round each word merges its best-ranked adjacent pair (the leftmost on a
tie), and words without a pair leave.  The rounds end when none is left.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotscope.llm.common import slices

SPACE = "▁"
ENCODED_TYPE = "ids array<int>, decoded string"
#: No merge crosses from a non-space to a space, or touches a line break.
_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Longer words are merged one at a time with a queue, whose cost does not grow with the square of the length.
LONG_WORD = 256
_NO_RANK = np.iinfo(np.int64).max


class PieceVocabulary:
    """Merge ranks and pieces of a byte-pair model with byte fallback."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        lib, size = self.library, len(self.library)
        pieces = {lib.id_to_piece(i): i for i in range(size)
                  if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))}
        if any(SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1) for p in pieces) or any(map(lib.is_unused, range(size))):
            raise ValueError("pieces that span words, and unused pieces, are not supported")
        self.byte_ids = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        # A symbol is a piece's id, or beyond those a character that is no piece.
        self.first_character = size
        scores = sorted({lib.get_score(i) for i in pieces.values()}, reverse=True)
        rank = {score: place for place, score in enumerate(scores)}
        inner = sorted({c for p in pieces for c in p if c not in pieces})
        self.symbols = pieces | {c: size + i for i, c in enumerate(inner)}
        self.merges = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    self.merges[left, right] = (rank[lib.get_score(i)], i)
        self.width = size + len(inner) + 1
        pairs = sorted((left * self.width + right, r, i) for (left, right), (r, i) in self.merges.items())
        self.pair, self.rank, self.merged = np.array(pairs or [(-1, 0, 0)], np.int64).T.copy()
        points = sorted((ord(p), s) for p, s in self.symbols.items() if len(p) == 1)
        self.points, self.point_symbols = np.array(points or [(0, 0)], np.int64).T.copy()

    def find_merges(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of adjacent symbols; no rank where they don't merge."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.pair, wanted), len(self.pair) - 1)
        known = (self.pair[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(known, self.rank[at], _NO_RANK), self.merged[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and each word's number of ids."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        at = np.minimum(np.searchsorted(self.points, points), len(self.points) - 1)
        # A character outside the vocabulary never merges: minus its code point, less one.
        symbols = np.where(self.points[at] == points, self.point_symbols[at], -points - 1)
        owner = np.repeat(np.arange(len(words)), sizes)
        done = []
        long = sizes[owner] > LONG_WORD
        if long.any():
            for word in np.flatnonzero(sizes > LONG_WORD):
                merged = self._merge_queued(symbols[owner == word].tolist())
                done.append((np.full(len(merged), word), np.array(merged, np.int64)))
            symbols, owner = symbols[~long], owner[~long]
        ranks, merged = self._ranks(symbols, owner)
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(ranks, first)
            words_here = np.diff(np.append(first, len(owner)))
            finished = np.repeat(best == _NO_RANK, words_here)
            if finished.any():
                done.append((owner[finished], symbols[finished]))
                going = ~finished
                symbols, owner, ranks, merged = symbols[going], owner[going], ranks[going], merged[going]
                words_here, best = words_here[best != _NO_RANK], best[best != _NO_RANK]
                if not len(symbols):
                    break
                first = np.cumsum(words_here) - words_here
            hits = np.flatnonzero(ranks == np.repeat(best, words_here))
            hits = hits[np.diff(owner[hits], prepend=-1) != 0]  # the leftmost of each word
            symbols[hits] = merged[hits]
            stays = np.ones(len(symbols), bool)
            stays[hits + 1] = False
            moved = hits - np.arange(len(hits))
            symbols, owner, ranks, merged = symbols[stays], owner[stays], ranks[stays], merged[stays]
            for place in (moved, moved[moved > 0] - 1):
                after = np.minimum(place + 1, len(symbols) - 1)
                found, into = self.find_merges(symbols[place], symbols[after])
                ranks[place] = np.where((after > place) & (owner[after] == owner[place]), found, _NO_RANK)
                merged[place] = into
        owners = np.concatenate([np.zeros(0, np.int64), *(o for o, _ in done)])
        order = np.argsort(owners, kind="stable")
        return self._to_ids(np.concatenate([np.zeros(0, np.int64), *(s for _, s in done)])[order], owners[order], len(words))

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ranks, merged = np.full(len(symbols), _NO_RANK), np.zeros(len(symbols), np.int64)
        if len(symbols) > 1:
            found, merged[:-1] = self.find_merges(symbols[:-1], symbols[1:])
            ranks[:-1] = np.where(owner[:-1] == owner[1:], found, _NO_RANK)
        return ranks, merged

    def _merge_queued(self, symbols: list[int]) -> list[int]:
        """The same merges for one long word, taking the next pair from a queue."""
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0 and (m := self.merges.get((symbols[i], symbols[after[i]]))):
                heapq.heappush(queue, (m[0], i, symbols[i], symbols[after[i]]))

        for i in range(len(symbols)):
            offer(i)
        gone = _NO_RANK
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = self.merges[left, right][1], gone, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s != gone]

    def _to_ids(self, symbols: np.ndarray, owner: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Spell symbols that are no piece in the ids of their UTF-8 bytes."""
        loose = np.flatnonzero((symbols < 0) | (symbols >= self.first_character))
        if len(loose):
            inner = {s: c for c, s in self.symbols.items() if s >= self.first_character}
            spelt = [inner[s] if s > 0 else chr(-s - 1) for s in symbols[loose].tolist()]
            data = [self.byte_ids[list(c.encode())] for c in spelt]
            width = np.ones(len(symbols), np.int64)
            width[loose] = [len(d) for d in data]
            start = np.cumsum(width) - width
            out = np.repeat(symbols, width)
            out[np.concatenate([np.arange(start[i], start[i] + len(d)) for i, d in zip(loose.tolist(), data)])] = np.concatenate(data)
            symbols, owner = out, np.repeat(owner, width)
        return symbols.astype(np.int32), np.bincount(owner, minlength=words)


class TextEncoder:
    """Encodes whole texts, keeping the ids of words seen before."""

    def __init__(self, vocabulary: PieceVocabulary, most_words: int = 800_000):
        self.vocabulary, self.most_words = vocabulary, most_words
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's number of ids."""
        if len(self.places) > self.most_words:
            self._forget()
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list(set(chain.from_iterable(split)).difference(self.places))
        if new:
            ids, sizes = self.vocabulary.encode_words(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        starts = np.cumsum(self.sizes) - self.sizes
        counts = np.fromiter(map(len, split), np.int64, len(split))
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        width = self.sizes[at]
        ends = np.cumsum(width)
        ids = self.ids[np.arange(int(width.sum())) + np.repeat(starts[at] - ends + width, width)]
        reach = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return ids, np.diff(reach)


@lru_cache(maxsize=2)
def _vocabulary(model_file: str) -> PieceVocabulary:
    return PieceVocabulary(model_file)


def encode_and_decode(text: Column, model_file: str) -> Column:
    """Struct column with the ids of whole texts and the text decoded from them.

    Ids equal those of the sentencepiece library for the same model, without
    begin or end marks.  Null counts as empty text, which has no ids.
    ``model_file`` must be readable at that path on every executor.
    """

    @F.arrow_udf(ENCODED_TYPE)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(model_file)
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            ids, sizes, decoded = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], []
            for part in slices(batch):
                found, counts = encoder.encode([t.as_py() or "" for t in part])
                ends = np.cumsum(counts)
                decoded += [vocabulary.library.decode(found[e - n:e].tolist()) if n else ""
                            for e, n in zip(ends.tolist(), counts.tolist())]
                ids.append(found)
                sizes.append(counts)
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], names=["ids", "decoded"])

    return encode.asNondeterministic()(text)
