"""Language identification by compression.

Each language is described by a zstandard dictionary of raw sample text.  A
text is compressed once with every dictionary; the language whose dictionary
leaves the fewest bytes is chosen.  Where whole bytes are too coarse to tell
short texts' languages apart, fractions of bits are counted.  A text whose two
best languages lie too close together is marked as rejected.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PREDICTION_TYPE = "lang_pred string, score double, rejected boolean"
#: Most bytes of a phrase that is looked up in sample text.
PHRASE = 6


@dataclass(frozen=True)
class LanguageProfiles:
    """Sample text of each language, used as raw-content dictionaries."""

    languages: tuple[str, ...]
    samples: tuple[bytes, ...]


def fit_profiles(labelled: DataFrame, documents_per_language: int = 80, sample_chars: int = 1500) -> LanguageProfiles:
    """Build the dictionaries from columns ``doc_id``, ``text`` and ``lang``.

    The fit is bounded: it takes ``documents_per_language`` documents of each
    language (those with the smallest id hashes) and up to ``sample_chars``
    characters from the middle of each.  Rows without a language or text are
    passed over.  Without any labelled row there are no profiles, and every
    text is undetermined.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.where("lang is not null and text is not null").select("doc_id", "lang")
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= documents_per_language)
        .select("doc_id")
    )
    ids = [row.doc_id for row in chosen.collect()]
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - sample_chars) / 2).cast("int"))
    rows = (
        labelled.where(F.col("doc_id").isin(ids)).where("lang is not null and text is not null")
        .select("doc_id", "lang", F.substring("text", middle, F.lit(sample_chars)).alias("part"))
        .collect()
    )
    parts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.doc_id, r.part)):
        parts.setdefault(row.lang, []).append(row.part.lower())
    return LanguageProfiles(tuple(parts), tuple("\n".join(p).encode() for p in parts.values()))


def sizer(profiles: LanguageProfiles, piece_bytes: int, level: int) -> Callable[[str], list[int]]:
    """A function giving a text's compressed size under each language's dictionary.

    Long texts are compressed in pieces of ``piece_bytes``, so that the
    dictionary counts as much at their end as at their start.
    """
    compressors = []
    for sample in profiles.samples:
        content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=level)
        compressors.append(zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False))

    def sizes(text: str) -> list[int]:
        data = text.lower().encode()
        pieces = [data[i:i + piece_bytes] for i in range(0, len(data), piece_bytes)]
        return [sum(len(c.compress(p)) for p in pieces) for c in compressors]

    return sizes


@lru_cache(maxsize=64)
def phrase_counts(sample: bytes) -> Counter[bytes]:
    """How often each phrase of up to ``PHRASE`` bytes stands in a sample."""
    return Counter(sample[i:i + n] for n in range(1, PHRASE + 1) for i in range(len(sample) - n + 1))


def fine_size(text: str, sample: bytes) -> float:
    """Size in bytes, with fractions, of a text written as the longest phrases that the sample has.

    A phrase takes fewer bits the more often the sample has it.
    """
    counts = phrase_counts(sample)
    data = f" {text.lower()} ".encode()
    bits, at = 0.0, 0
    while at < len(data):
        phrase = next((p for n in range(PHRASE, 0, -1) if (p := data[at:at + n]) in counts), data[at:at + 1])
        bits += math.log2((len(sample) + 1) / (counts[phrase] or 0.5))
        at += len(phrase)
    return bits / 8


def identify_language(text: Column, profiles: LanguageProfiles, min_margin: float = 0.002,
                      piece_bytes: int = 4096, level: int = 5) -> Column:
    """Struct column with ``lang_pred``, ``score`` and ``rejected`` for a text column.

    ``score`` is the chosen language's share when each further byte of
    compressed size halves a language's weight.  ``rejected`` is true when the
    runner-up needs less than ``min_margin`` more bytes than the winner, and
    when the text is null or has no letter; the language is then ``und`` only
    in the latter case.  Where that margin is under one byte and the sizes are
    equal, ``fine_size`` takes their place.  Sizes equal even then go to the
    language first in order of name.
    """

    def narrow(found: list[float]) -> bool:
        best, *others = sorted(found)
        return bool(others) and others[0] - best < min_margin * best

    @F.arrow_udf(PREDICTION_TYPE)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes = sizer(profiles, piece_bytes, level)
        for batch in batches:
            langs, scores, rejected = [], [], []
            for value in batch:
                content = value.as_py()
                if not profiles.languages or not content or not any(map(str.isalpha, content)):
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    rejected.append(True)
                    continue
                found: list[float] = [*sizes(content)]
                if min_margin * min(found) < 1 and narrow(found):
                    found = [fine_size(content, sample) for sample in profiles.samples]
                ranked = sorted(range(len(found)), key=found.__getitem__)
                best = found[ranked[0]]
                langs.append(profiles.languages[ranked[0]])
                scores.append(1 / sum(2.0 ** max(best - size, -1000) for size in found))
                rejected.append(narrow(found))
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                names=["lang_pred", "score", "rejected"])

    return predict.asNondeterministic()(text)
