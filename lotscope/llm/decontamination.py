"""Benchmark passages in training documents, found by spaced seeds.

A seed looks at four words that stand close together, so a passage is found
although words around them were replaced.  Equal seeds of documents and
benchmark items are joined, and the passages around each hit are compared word
by word.  Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotscope.llm.common import SPACES
from lotscope.session import materialize

#: Word positions that each seed compares.  However a fifth of the words in a
#: passage of 10 to 20 were replaced, one of the two fits between them.
SEEDS = ((0, 1, 2, 3), (0, 1, 2, 4))
SEED_WORDS = 4
#: A passage is a window of so many words, and the words on either side of it.
WINDOW = 10
AROUND = 5


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words, lower-cased and separated by ASCII white space; none for null."""
    spaced = F.translate(F.lower(F.coalesce(text, F.lit(""))), SPACES, " " * len(SPACES))
    return F.transform(F.filter(F.split(spaced, " "), lambda w: w != ""), lambda w: F.xxhash64(w))


def _seed(hashes: Column, start: Column, number: int) -> Column:
    return F.xxhash64(F.lit(number), *(F.get(hashes, start + place) for place in SEEDS[number]))


def text_seeds(hashes: Column) -> Column:
    """The keys of all seeds at every word, those of one word next to each other.

    A seed that reaches past the end takes the words there are.
    """
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - SEED_WORDS + 1, F.lit(0)))
    return F.flatten(F.transform(starts, lambda _, i: F.array(*(_seed(hashes, i, number) for number in range(len(SEEDS))))))


def _with_seeds(texts: DataFrame, key: str, words: str, place: str) -> DataFrame:
    keys = texts.where(F.size(words) >= WINDOW).select(key, F.posexplode(text_seeds(F.col(words))).alias("at", "seed"))
    return keys.select(key, F.floor(F.col("at") / len(SEEDS)).cast("int").alias(place), "seed")


def find_benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, min_share: float = 0.8,
                            most_broadcast: int = 200_000) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` whose texts share a passage.

    A passage is a window of ten words with the up to five words before and
    after it that both texts have.  At least ``min_share`` of its words must be
    equal; ``share`` is the best value found.  No passage is missed for a
    ``min_share`` of 0.8 or more; below that, some are.  Texts under ten words
    share no passage, and rows without id are passed over.  Benchmark seeds are counted and broadcast in blocks of about
    ``most_broadcast`` rows, so any benchmark fits.
    """
    items = benchmark.where("item_id is not null").select("item_id", word_hashes(F.col("text")).alias("item_words"))
    seeds = _with_seeds(items, "item_id", "item_words", "item_place")
    blocks = max(1, -(-seeds.count() // most_broadcast))
    texts = documents.where("doc_id is not null").select("doc_id", word_hashes(F.col("text")).alias("words"))
    windows = _with_seeds(texts, "doc_id", "words", "place")
    hits = None
    for block in range(blocks):
        part = seeds.where(F.pmod(F.xxhash64("seed"), F.lit(blocks)) == block)
        found = windows.join(F.broadcast(part), "seed")
        hits = found if hits is None else hits.unionByName(found)
    # Hits of one alignment, no more than the item has words.
    aligned = (hits.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
               .agg(F.collect_set("item_place").alias("places")))
    aligned = materialize(aligned, "seed-hits")
    both = texts.join(aligned, "doc_id").join(items, "item_id")

    start = F.greatest(F.lit(0), -F.col("shift"))
    end = F.least(F.size("item_words"), F.size("words") - F.col("shift"))
    # Windows whose passage holds the hit, where both texts have all of the window.
    near = F.flatten(F.transform("places", lambda hit: F.sequence(hit + SEED_WORDS - WINDOW - AROUND, hit + AROUND)))
    windows_hit = F.filter(F.array_distinct(near), lambda p: (p >= start) & (p <= end - WINDOW))

    def share(place: Column) -> Column:
        first = F.greatest(place - AROUND, start)
        length = F.least(place + WINDOW + AROUND, end) - first
        equal = F.zip_with(F.slice("words", first + F.col("shift") + 1, length), F.slice("item_words", first + 1, length), lambda a, b: a == b)
        return F.size(F.filter(equal, lambda x: x)) / length

    return (both.select("doc_id", "item_id", F.array_max(F.transform(windows_hit, share)).alias("share"))
            .where(F.col("share") >= min_share).groupBy("doc_id", "item_id").agg(F.max("share").alias("share")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without a benchmark passage, with the input's columns.  Rows without id stay."""
    found = find_benchmark_overlaps(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
