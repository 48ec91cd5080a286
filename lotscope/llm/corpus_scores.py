"""Scores of all texts of a corpus under a Katz backoff model of a part of it.

The model is that of :mod:`lotscope.llm.language_model` with sequences of up to
three words, but it is never written as tables.  Every token, with the two words
before it, is sent once to the part of the corpus's contexts that its preceding
word belongs to.  There all sequences around that word meet, so they are counted
and scored on the spot, and only sums for each text leave.  Single words, which
belong to no context, are counted in every part and their totals sent back to it.

Tokens travel as packed arrays: each row holds what one stretch of texts has for
one part, with a dictionary of the words used.  Words common in a small sample are
named there by their place in it, which only saves space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotscope.llm.common import slices
from lotscope.llm.language_model import END, LARGEST_DISCOUNTED, START, good_turing

#: Text whose tokens are packed together, and text for each part of the contexts, in bytes.
STRETCH_BYTES, PART_BYTES = 32 << 20, 16 << 20
#: Common words with short names, and the texts and characters of each that they are looked for in.
COMMON_WORDS, SAMPLE_TEXTS, SAMPLE_CHARACTERS = 1 << 16, 2000, 4000
_START, _END = (xxhash.xxh64_intdigest(name.encode()) for name in (START, END))
_TOKENS = "part long, stretch long, ids binary, no_id binary, learn binary, lengths binary, common binary, words binary, codes binary"
_COUNTS = "owner long, part long, words binary, counts binary, singles array<long>, pairs array<long>, triples array<long>"
_PART_SUMS = "stretch long, ids binary, no_id binary, n_tokens binary, n_known binary, base_score binary, score binary, train_tokens long"
_SUMS = "doc_id long, n_tokens long, n_known long, base_score double, score double, train_tokens long"


def _pack(values: np.ndarray) -> bytes:
    """Compress an array, its lowest bytes first and its highest last."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, each text with its end, and the texts' numbers of tokens."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = lists.flatten()
    owner = pc.list_parent_indices(lists).to_numpy()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    coded = words.dictionary_encode()
    names = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.cast("binary").to_pylist()), np.uint64, len(coded.dictionary))
    lengths = np.bincount(owner[real], minlength=len(texts)) + 1
    tokens = np.full(lengths.sum(), _END, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[np.cumsum(lengths) - 1] = False
    tokens[inner] = names[coded.indices.to_numpy()[real]]
    return tokens, lengths


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, whether they are missing, whether to learn from them, lengths and tokens of a stretch of texts."""
    kept, size = [], 0
    for batch in batches:
        start = 0
        for texts in slices(batch["text"], STRETCH_BYTES // 4):
            rows = batch.slice(start, len(texts))
            start += len(texts)
            tokens, lengths = _hashed(texts)
            ids, learn = rows["doc_id"], rows["learn"].to_numpy(zero_copy_only=False)
            kept.append((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), learn, lengths, tokens))
            size += texts.nbytes
            if size >= STRETCH_BYTES:
                yield tuple(map(np.concatenate, zip(*kept)))
                kept, size = [], 0
    if kept:
        pa.default_memory_pool().release_unused()
        yield tuple(map(np.concatenate, zip(*kept)))


def _common_words(documents: DataFrame, parts: int) -> tuple[np.ndarray, int]:
    """Names of the most frequent words in the beginnings of a few texts, and how many of them fill half a part or more."""
    rows = documents.select(F.left("text", F.lit(SAMPLE_CHARACTERS))).head(SAMPLE_TEXTS)
    tokens, lengths = _hashed(pa.array([text for text, in rows], pa.string()))
    names, counts = np.unique(np.append(tokens, np.full(len(lengths), _START, np.uint64)), return_counts=True)
    order = np.argsort(-counts, kind="stable")[:COMMON_WORDS]
    return names[order], int((2 * parts * counts[order] > counts.sum()).sum())


def _with_contexts(lengths: np.ndarray, tokens: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Names of the words, their places among the common ones, and codes of the two words before each token and its own.

    Common words come first, then the others by falling frequency.
    """
    coded = pa.array(np.append(tokens, np.uint64(_START))).dictionary_encode()
    codes, names = coded.indices.to_numpy(), coded.dictionary.to_numpy()
    place = pc.index_in(coded.dictionary, pa.array(common)).fill_null(len(common)).to_numpy()
    order = np.lexsort((-np.bincount(codes), place))
    rank = np.empty(len(names), np.int32)
    rank[order] = np.arange(len(names), dtype=np.int32)
    codes = rank[codes]
    start, w = codes[-1:], codes[:-1]
    first = np.cumsum(lengths) - lengths
    v = np.concatenate([start, w[:-1]])
    v[first] = start
    u = np.concatenate([start, v[:-1]])
    u[first] = start
    return names[order], place[order], u, v, w


def _runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value of a sorted array with its place."""
    values, starts = np.unique(keys, return_index=True)
    for value, start, stop in zip(values.tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]):
        yield value, slice(start, stop)


def _deal_tokens(documents: DataFrame, parts: int, common: np.ndarray, alone: int) -> DataFrame:
    """All tokens with the two words before them, one row for each stretch and part.

    The first ``alone`` common words have parts of their own, beyond the others.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, no_id, learn, lengths, tokens in _stretches(batches):
            names, place, u, v, w = _with_contexts(lengths, tokens, common)
            part = np.where(place < alone, parts + place, names % np.uint64(parts)).astype(np.min_scalar_type(parts + alone))[v]
            text = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
            order = np.argsort(part, kind="stable")
            for p, at in _runs(part[order]):
                here = order[at]
                codes = np.concatenate([u[here], v[here], w[here]])
                used = np.zeros(len(names), bool)
                used[codes] = True
                short = np.cumsum(used, dtype=np.int32) - 1
                listed = place < len(common)
                n = np.bincount(text[here], minlength=len(ids))
                found = n > 0
                yield pa.RecordBatch.from_pylist([{
                    "part": p, "stretch": int(ids[0]), "ids": _pack(np.diff(ids[found], prepend=0)), "no_id": _pack(no_id[found]), "learn": _pack(learn[found]),
                    "lengths": _pack(n[found].astype(np.int32)), "common": _pack(np.diff(place[used & listed], prepend=0).astype(np.int32)),
                    "words": _pack(names[used & ~listed]), "codes": _pack(short[codes])}])

    return documents.mapInArrow(deal, _TOKENS)


def _column(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [_unpack(packed, kind) for packed in table[name].to_pylist()]


def _read_tokens(dealt: pa.Table, common: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Names of a part's words, and the words' codes: those of the two words before each token and its own."""
    words = [np.concatenate([common[np.cumsum(steps)], others]) for steps, others in zip(
        _column(dealt, "common", np.int32), _column(dealt, "words", np.uint64))]
    coded = pa.array(np.concatenate(words)).dictionary_encode()
    own = np.split(coded.indices.to_numpy(), np.cumsum([len(x) for x in words])[:-1])
    return coded.dictionary, np.concatenate([code[_unpack(c.as_py(), np.int32)].reshape(3, -1) for code, c in zip(own, dealt["codes"])], axis=1)


def _pairs(codes: np.ndarray, size: int) -> np.ndarray:
    """A number for the last two words of each token: the first one's times ``size``, the number of words, plus the second's."""
    return codes[1].astype(np.int64) * size + codes[2]


def _triples(codes: np.ndarray, size: int) -> np.ndarray:
    """A number for all three words of each token: that of the first two times ``size`` plus the last one's."""
    before = np.zeros(size, bool)
    before[codes[1]] = True
    context = (np.cumsum(before) - 1)[codes[1]]
    context *= size
    context += codes[0]
    if int(before.sum()) * size * size >= 1 << 63:
        context = np.unique(context, return_inverse=True)[1]
    context *= size
    context += codes[2]
    return context


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    """How many of the counts are 1, 2, ..., up to one more than the largest discounted."""
    return np.bincount(counts[counts <= LARGEST_DISCOUNTED + 1], minlength=LARGEST_DISCOUNTED + 2)[1:].tolist()


def _repeats(keys: np.ndarray) -> np.ndarray:
    """How often each distinct key occurs; keys are not negative."""
    return np.diff(np.flatnonzero(np.diff(np.sort(keys), prepend=-1, append=-1)))


def _part_counts(parts: int, common: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Training counts of the words of one part, dealt to the owners of the words.

    The first row also tells how many pairs and triples were seen once, twice, ...
    """

    def count(dealt: pa.Table) -> pa.Table:
        names, codes = _read_tokens(dealt, common)
        learn = np.repeat(*map(np.concatenate, (_column(dealt, "learn", np.bool_), _column(dealt, "lengths", np.int32))))
        seen = [_counts_of_counts(_repeats(number(codes, len(names))[learn])) for number in (_pairs, _triples)]
        w = codes[2]
        used = np.flatnonzero(np.bincount(w, minlength=len(names)))
        names, counts = names.to_numpy()[used], np.bincount(w[learn], minlength=len(names))[used]
        owner = (names >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(owner)
        rows = [{"owner": o, "part": dealt["part"][0].as_py(), "words": _pack(names[order[at]]), "counts": _pack(counts[order[at]]),
                 "singles": [0], "pairs": [0], "triples": [0]} for o, at in _runs(owner[order])]
        rows[0] |= dict(zip(("pairs", "triples"), seen))
        return pa.Table.from_pylist(rows)

    return count


def _total_counts(counted: pa.Table) -> pa.Table:
    """Put the words' counts in all parts in the place of those in one part.

    The first row also tells how many words were seen once, twice, ..., and the numbers of tokens and of words.
    """
    words = _column(counted, "words", np.uint64)
    code = pa.array(np.concatenate(words)).dictionary_encode().indices.to_numpy()
    total = np.bincount(code, np.concatenate(_column(counted, "counts", np.int64))).astype(np.int64)
    packed = [_pack(total[own]) for own in np.split(code, np.cumsum([len(x) for x in words])[:-1])]
    singles = [[*_counts_of_counts(total), int(total.sum()), int((total > 0).sum())], *[[0]] * (len(words) - 1)]
    return pa.table({name: counted[name] for name in counted.column_names} | {"counts": packed, "singles": singles})


def _kept(counts: np.ndarray, factors: list[float]) -> np.ndarray:
    return counts * np.array([1.0, *factors, 1.0])[np.minimum(counts, len(factors) + 1)]


def _single(counts: np.ndarray, n: list[int], total: int) -> np.ndarray:
    """Probabilities of single words with these counts, of which ``n[r - 1]`` words have count ``r``."""
    if not total:
        return np.ones(len(counts))
    factors = good_turing([0, *n])
    unknown = sum(r * n[r - 1] * (1 - f) for r, f in enumerate(factors, 1)) / total
    if unknown < 1 / (total + 1):  # every count was too large to be discounted
        return np.maximum(counts, 1) / (total + 1)
    return np.where(counts > 0, _kept(counts, factors) / total, unknown)


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the place of each key among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    del keys  # a large part needs the memory
    new = np.diff(ordered, prepend=-1) != 0
    place = np.empty(len(order), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return ordered[new], place


def _backed_off(context: np.ndarray, counts: np.ndarray, n: list[int], lower: np.ndarray) -> np.ndarray:
    """Probability of every sequence, given its context's number and its word's probability after the shorter context."""
    kept, known = _kept(counts, good_turing([0, *n])), counts > 0
    size = int(context[-1]) + 1
    seen, all_kept, below = (np.bincount(context[known], x[known], size) for x in (counts, kept, lower))
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.maximum(1 - all_kept / seen, 1 / (seen + 1))
        scale, backoff = (1 - left) / all_kept, np.where(seen > 0, left / (1 - below), 1.0)
    return np.where(known, kept * scale[context], lower * backoff[context])


def _part_scores(common: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sums over the tokens that each text has in one part, one row for each stretch."""

    def score(dealt: pa.Table, counted: pa.Table) -> pa.Table:
        *singles, total, types = dealt["singles"][0].as_py()
        pairs, triples = (dealt[c][0].as_py() for c in ("pairs", "triples"))
        names, codes = _read_tokens(dealt, common)
        counts = np.zeros(len(names), np.int64)
        known = pa.array(np.concatenate(_column(counted, "words", np.uint64)))
        counts[pc.index_in(known, names).to_numpy()] = np.concatenate(_column(counted, "counts", np.int64))
        ids = np.concatenate([np.cumsum(steps) for steps in _column(dealt, "ids", np.int64)])
        no_id, learn, lengths = (np.concatenate(_column(dealt, c, kind)) for c, kind in (("no_id", np.bool_), ("learn", np.bool_), ("lengths", np.int32)))
        starts, learn = np.cumsum(lengths) - lengths, np.repeat(learn, lengths)
        base = np.log10((counts + 1) / (total + types + 1))
        sums = [np.add.reduceat(x[codes[2]], starts) for x in ((counts > 0).astype(np.int64), base)]
        keys, place = _numbered(_pairs(codes, len(names)))
        context, word = np.divmod(keys, len(names))
        p = _backed_off(context, np.bincount(place[learn], minlength=len(keys)), pairs, _single(counts, singles, total)[word])[place]
        keys, place = _numbered(_triples(codes, len(names)))
        lower = np.empty(len(keys))
        lower[place] = p
        context = np.cumsum(np.diff(keys // len(names), prepend=-1) != 0) - 1
        p = np.log10(_backed_off(context, np.bincount(place[learn], minlength=len(keys)), triples, lower))[place]
        ends = np.cumsum([len(x) for x in _column(dealt, "lengths", np.int32)])[:-1]
        packed = [[_pack(x) for x in np.split(column, ends)] for column in (lengths.astype(np.int64), *sums, np.add.reduceat(p, starts))]
        return pa.table([dealt["stretch"], dealt["ids"], dealt["no_id"], *packed, np.full(len(dealt), total)],
                        ["stretch", "ids", "no_id", "n_tokens", "n_known", "base_score", "score", "train_tokens"])

    return score


def _text_sums(scored: pa.Table) -> pa.Table:
    """Sums over all parts for the texts of one stretch."""
    ids = pa.array(np.concatenate([np.cumsum(steps) for steps in _column(scored, "ids", np.int64)]), mask=np.concatenate(_column(scored, "no_id", np.bool_)))
    kinds = {"n_tokens": np.int64, "n_known": np.int64, "base_score": np.float64, "score": np.float64}
    sums = pa.table({"doc_id": ids} | {name: np.concatenate(_column(scored, name, kind)) for name, kind in kinds.items()}).group_by("doc_id").aggregate(
        [(name, "sum") for name in kinds])
    columns = [sums["doc_id"], *[sums[f"{name}_sum"] for name in kinds], np.full(len(sums), scored["train_tokens"][0].as_py())]
    return pa.table(columns, ["doc_id", *kinds, "train_tokens"])


def score_corpus(documents: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every text under a model of the texts for which ``learn`` is true.

    ``documents`` has ``doc_id`` (a long) and ``text``; the result has the columns
    of :func:`lotscope.llm.language_model.score_texts` and ``train_tokens``.  Each
    word is scored after the two before it.  One task counts all sequences around
    one word, so it holds the tokens that follow the most frequent word.
    """
    documents = documents.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    parts = 1 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    common, alone = _common_words(documents, parts)
    # The tokens are shuffled once: counting and scoring read the same shuffled rows.
    dealt = _deal_tokens(documents, parts, common, alone).repartition(parts, "part")
    counted = dealt.groupBy("part").applyInArrow(_part_counts(parts, common), _COUNTS).repartition(parts, "owner")
    counted = counted.groupBy("owner").applyInArrow(_total_counts, _COUNTS).repartition(parts, "part")
    seen = counted.agg(*[F.array(*[F.sum(F.get(c, F.lit(i))) for i in range(LARGEST_DISCOUNTED + more)]).alias(c)
                         for c, more in (("singles", 3), ("pairs", 1), ("triples", 1))])
    scored = dealt.crossJoin(F.broadcast(seen)).groupBy("part").cogroup(counted.groupBy("part")).applyInArrow(_part_scores(common), _PART_SUMS)
    scored = scored.groupBy("stretch").applyInArrow(_text_sums, _SUMS)
    return scored.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")],
                                        F.max("train_tokens").alias("train_tokens"))
