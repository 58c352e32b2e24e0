"""Distinguish edited copies from documents that only quote a source, using word shingles.

Line-level comparison cannot separate the two, because adding one word changes the whole line.
Removing the unchanged lines from an edited copy would leave only incoherent edited fragments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.corpus import row_key
from scoreloom.llm.tasks import readable
from scoreloom.operators.joins import KeyBloomFilter, salted_join
from scoreloom.sources.workspace import materialize

SHINGLE_WORDS = 5
# Maximum length ratio between an edited copy and its source. This also keeps the cost proportional
# to the size of the copies, even when a frequently quoted source is very long.
MAX_GROWTH_FACTOR = 2
# Candidates per salt bucket. A heavily copied source is replicated to each of its buckets.
CANDIDATES_PER_SALT = 64


def find_edited_copies(
    docs: DataFrame, candidates: DataFrame, similarity: float
) -> DataFrame:
    """Return the ``key`` of each candidate whose text is similar to that of its ``source``.

    Uses Jaccard similarity over lowercased five-word shingles of the full texts. A shorter text is
    a single shingle. A Bloom filter keeps almost all unreferenced texts out of the shuffle.
    """

    def select_texts(key_col: str) -> DataFrame:
        key = row_key().cast(candidates.schema[key_col].dataType)
        keyed = docs.select(
            key.alias(key_col), readable("text").alias(f"{key_col}_text")
        )
        return (
            KeyBloomFilter(candidates, key_col)
            .possible(keyed)
            .dropDuplicates([key_col])
        )

    candidate_texts = materialize(select_texts("key").join(candidates, "key"))
    pairs = salted_join(
        select_texts("source"), candidate_texts, "source", CANDIDATES_PER_SALT
    )
    sizes = [F.octet_length(name).cast("long") for name in ("key_text", "source_text")]
    is_comparable = F.greatest(*sizes) <= MAX_GROWTH_FACTOR * F.least(*sizes)
    jaccard = F.when(is_comparable, _jaccard_similarity("key_text", "source_text"))
    return pairs.where(F.col("key").isNotNull() & (jaccard >= similarity)).select("key")


def _jaccard_similarity(left_col: str, right_col: str) -> Column:
    def build_shingles(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            # Inside a higher-order function, slicing would copy all words for each shingle.
            return F.xxhash64(
                *[F.get(words, start + offset) for offset in range(SHINGLE_WORDS)]
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
        )
        return F.array_distinct(F.transform(starts, hash_shingle))

    def compute_jaccard(sets: Column) -> Column:
        intersection_size = F.size(F.array_intersect(sets[0], sets[1]))
        return F.try_divide(intersection_size, F.size(F.array_union(sets[0], sets[1])))

    words = [
        F.regexp_extract_all(F.lower(col), F.lit(r"\S+"), 0)
        for col in (left_col, right_col)
    ]
    # Bind the words and shingles as lambda arguments so they are evaluated once, not at each use.
    return F.transform(
        F.array(F.transform(F.array(*words), build_shingles)), compute_jaccard
    )[0]
