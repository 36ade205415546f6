"""Group the spelling variants of a corpus with the pivotal prefix filter (Deng et al., 2014).

Bigrams are ranked by ascending frequency. One edit changes at most two, so a word's *prefix* is its
three rarest bigrams, and its *pivots* are the non-overlapping pair of those with the lowest total
frequency. An edit leaves one pivot intact. For two words at edit distance 1, the one whose prefix
ends on the rarer bigram therefore has a pivot in the other's prefix, at the same offset from the
start or end. Only candidate pairs that share a (bigram, position, length) bucket are verified.

There are few distinct bigrams, so buckets grow with the vocabulary. Large buckets are salted by
edit position: their words are split into sections and joined only if they match outside one section.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.llm.tasks import (
    Batches,
    apply_text_udf,
    sum_partition_vectors,
    to_list_array,
)
from watchstats.llm.text import RaggedArray, count_remaining_items, to_utf8_bytes
from watchstats.plans.joins import lookup_join
from watchstats.plans.staging import stage, stage_counted, staging_loop

# ASCII letters and the upper quarter of Latin-1 (U+00C0 to U+00FF).
LETTERS = "A-Za-zÀ-ÿ"
GRAM, PREFIX, PIVOTS = 2, 3, 2
# Buckets with more words than this get an extra section for each eightfold increase in size.
LARGE_BUCKET_THRESHOLD = 16

# Each Latin-1 bigram has a unique hash slot. Other bigrams may collide, which only adds candidates.
_NUM_HASH_SLOTS = 1 << 16
# A prefix includes duplicates of its last bigram, since an edit can create two more of them. An
# intact pivot is then among the first five occurrences, after at most two rarer bigrams.
_MAX_PREFIX_LENGTH = 7
_POSITION_BITS = 31
_BUCKET_KEY = ["gram", "place", "length"]


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for each maximal sequence of `LETTERS`, with A-Z lower-cased.

    Null or empty text yields no rows. Duplicate input rows are not deduplicated.
    """
    tokens = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), 0)
    lowercased = F.translate("word", ascii_uppercase, ascii_lowercase)
    return docs.select("doc_id", F.explode(tokens).alias("word")).withColumn(
        "word", lowercased
    )


def group_spelling_variants(
    words: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10
) -> DataFrame:
    """Map words to their canonical spellings, given one row per occurrence of a `word`.

    Returns `word`, `form`, `root`, `n`, `n_near` and `form_n` for words with at least `min_length`
    code points and `min_count` occurrences (`n`). Two words are neighbours if they differ by one
    inserted, deleted or substituted code point. `form` is the word's most frequent neighbour (ties
    broken lexicographically) if it is at least `dominance` times as frequent, and null otherwise.
    `root` is the last word in the chain of `form` links.

    Null words and all other columns are ignored. Empty input gives empty output.
    """
    if min_length < GRAM * PIVOTS or dominance <= 1:
        raise ValueError(
            f"min_length must be at least {GRAM * PIVOTS}, and dominance above 1"
        )
    eligible_words = words.select(F.make_valid_utf8("word").alias("word")).filter(
        F.length("word") >= min_length
    )
    word_counts = eligible_words.groupBy("word").agg(F.expr("count(1) AS n"))
    vocabulary = stage(word_counts.filter(F.col("n") >= min_count))
    symmetric_pairs = find_one_edit_pairs(vocabulary).selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    is_dominant = F.expr("-best.rarity") >= dominance * F.col("n")
    neighbours = stage(
        symmetric_pairs.groupBy("a.word", "a.n")
        .agg(
            F.expr("count(1) AS n_near"),
            F.expr("min(struct(-b.n AS rarity, b.word)) AS best"),
        )
        .withColumn("best", F.when(is_dominant, F.col("best")))
        .selectExpr("word", "n_near", "best.word AS form", "-best.rarity AS form_n")
    )
    roots = _resolve_roots(neighbours.selectExpr("word", "form AS root").dropna())
    return (
        vocabulary.join(neighbours, "word", "left")
        .join(roots, "word", "left")
        .withColumn("root", F.coalesce("root", "word"))
        .selectExpr(
            "word", "form", "root", "n", "coalesce(n_near, 0) AS n_near", "form_n"
        )
    )


def find_one_edit_pairs(
    vocabulary: DataFrame, large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return each pair of (`word`, `n`) rows at edit distance 1 once, as structs `a` and `b`.

    Words must be unique and at least four code points long. `large_bucket_threshold` affects only
    performance, never the result.
    """
    signatures = stage(_with_signatures(vocabulary))
    gram_expr = f"shiftright(code, {_POSITION_BITS}) AS gram"
    position_expr = f"code % {1 << _POSITION_BITS}"
    prefix_index = signatures.selectExpr(
        "entry", "length", "explode(prefix) AS code"
    ).selectExpr("entry", gram_expr, f"{position_expr} AS place", "length")
    # An edit after the first pivot does not move it. Any other edit shifts the second pivot by the
    # change in word length.
    probes = (
        signatures.selectExpr("entry", "length", "posexplode(pivots) AS (second, code)")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS growth")
        .withColumn("length", F.expr("length + growth"))
        .selectExpr(
            "entry", gram_expr, f"{position_expr} + second * growth AS place", "length"
        )
    )
    sections_expr = f"int(least(length, 1 + ceil(log(8, greatest(count / {large_bucket_threshold}, 1))))) AS sections"
    buckets = stage(
        prefix_index.groupBy(_BUCKET_KEY)
        .count()
        .selectExpr(*_BUCKET_KEY, sections_expr)
    )
    return (
        _salt_entries(probes, buckets, "a")
        .join(_salt_entries(prefix_index, buckets, "b"), "key")
        .filter("if(a < b, levenshtein(a.word, b.word, 1) = 1, false)")
        .select("a", "b")
        .distinct()
    )


def choose_pivots(
    positions: np.ndarray, weights: np.ndarray, num_pivots: int = PIVOTS
) -> np.ndarray:
    """Return the column indices of each row's `num_pivots` disjoint bigrams of minimum total weight.

    Each row must be sorted by position. Uses dynamic programming, where `cost` is the minimum
    weight of a selection ending at each bigram.
    """
    may_follow = positions[:, :, None] >= positions[:, None, :] + GRAM
    cost, backpointers = weights, []
    for _ in range(num_pivots - 1):
        candidate_costs = np.where(may_follow, cost[:, None, :], np.inf)
        backpointers.append(candidate_costs.argmin(2))
        cost = weights + candidate_costs.min(2)
    pivot_indices = [cost.argmin(1, keepdims=True)]
    for predecessors in reversed(backpointers):
        pivot_indices.append(np.take_along_axis(predecessors, pivot_indices[-1], 1))
    return np.hstack(pivot_indices[::-1])


def _with_signatures(vocabulary: DataFrame) -> DataFrame:
    """Compute each word's bucket `entry`, and its `prefix` and `pivots` as (rank, position) codes.

    Entries sort by the rank of the last bigram in their prefix.
    """

    def count_bigrams(batches: Batches) -> np.ndarray:
        return sum(
            np.bincount(_hash_bigrams(batch["text"]).values, None, _NUM_HASH_SLOTS)
            for batch in batches
        )

    texts = vocabulary.selectExpr("word AS text", "n")
    counts = sum_partition_vectors(texts, count_bigrams, _NUM_HASH_SLOTS)
    rank_by_slot = np.argsort(np.argsort(counts, kind="stable"))
    weight_by_rank = np.sort(counts)

    def compute_signatures(words: pa.Array) -> pa.Array:
        prefix = _build_prefixes(_hash_bigrams(words), rank_by_slot)
        rarest_codes = prefix.values[prefix.offsets[:-1, None] + np.arange(PREFIX)]
        sorted_codes = np.take_along_axis(
            rarest_codes, np.argsort(rarest_codes % (1 << _POSITION_BITS)), 1
        )
        ranks, positions = np.divmod(sorted_codes, 1 << _POSITION_BITS)
        pivots = np.take_along_axis(
            sorted_codes, choose_pivots(positions, weight_by_rank[ranks]), 1
        )
        columns = prefix.to_arrow(), to_list_array(pivots), ranks.max(1)
        return pa.StructArray.from_arrays(columns, ["prefix", "pivots", "last"])

    signature_col = apply_text_udf(
        texts, compute_signatures, "prefix array<long>, pivots array<long>, last long"
    )
    return texts.withColumn("grams", signature_col).selectExpr(
        "struct(grams.last, text AS word, n) AS entry",
        "length(text) AS length",
        "grams.prefix",
        "grams.pivots",
    )


def _hash_bigrams(words: pa.Array) -> RaggedArray:
    """Return the hash slot of each bigram in each word."""
    code_points = np.frombuffer(
        to_utf8_bytes(words).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    chars = RaggedArray.of_sizes(code_points, pc.utf8_length(words).to_numpy())
    slots = (256 * code_points + chars.shifted(1, 0)) % _NUM_HASH_SLOTS
    return RaggedArray(slots, chars.offsets).where(count_remaining_items(chars) >= GRAM)


def _build_prefixes(bigrams: RaggedArray, rank_by_slot: np.ndarray) -> RaggedArray:
    """Return each word's prefix as packed (rank, position) codes, rarest bigram first."""
    word_starts = bigrams.offsets[:-1].repeat(bigrams.sizes())
    positions = np.arange(len(word_starts)) - word_starts
    ranks = rank_by_slot[bigrams.values]
    order = np.argsort(word_starts * _NUM_HASH_SLOTS + ranks, kind="stable")
    codes = (ranks << _POSITION_BITS | positions)[order]
    ranks = ranks[order]
    in_prefix = (ranks <= ranks[word_starts + PREFIX - 1]) & (
        positions < _MAX_PREFIX_LENGTH
    )
    return RaggedArray(codes, bigrams.offsets).where(in_prefix)


def _salt_entries(entries: DataFrame, buckets: DataFrame, alias: str) -> DataFrame:
    """Replicate each entry once per section of its bucket, with a salted join `key`.

    The key hashes the bucket key, the section index and the text outside that section.
    """
    head_expr = "left(entry.word, int(section * length div sections))"
    tail_expr = "right(entry.word, int(length - (section + 1) * length div sections))"
    join_key_expr = (
        f"xxhash64({', '.join(_BUCKET_KEY)}, section, {head_expr}, {tail_expr}) AS key"
    )
    return (
        lookup_join(entries, buckets, _BUCKET_KEY)
        .selectExpr("*", "explode(sequence(0L, sections - 1)) AS section")
        .selectExpr(join_key_expr, f"entry AS {alias}")
    )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each `word` to its final `root` by pointer jumping, doubling the hops each pass."""
    changed = True
    with staging_loop() as keep_only_latest:
        while changed:
            joined = lookup_join(links, links.toDF("root", "further"), "root", "left")
            joined, changed = stage_counted(joined, "count(further)")
            links = joined.selectExpr("word", "coalesce(further, root) AS root")
            keep_only_latest()
    return links
