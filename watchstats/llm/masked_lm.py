"""Score documents by masked pseudo-likelihood using a small network trained on the corpus.

Each token is masked in turn and predicted from the two tokens on either side. Frequent words have
dedicated input and output IDs, while rare words are hashed into shared buckets. A bucket's
probability is split among its words by their exact corpus counts, which stay in a DataFrame and are
joined at scoring time. Every word thus gets its own context-dependent probability, regardless of
vocabulary size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.llm.tasks import Batches, apply_text_udf, map_text_slices
from watchstats.llm.text import RaggedArray, tokens, to_utf8_bytes
from watchstats.llm.window_network import EMBEDDING_DIM, WindowNetwork
from watchstats.plans.joins import lookup_join
from watchstats.plans.staging import stage

CONTEXT_OFFSETS = (-2, -1, 1, 2)
# A training round with `n` times this many tokens is split into sqrt(n) shards.
TOKENS_PER_SHARD = 1 << 18

# Updates are quantized to integer multiples of this step so that their sum is order-independent.
_QUANTIZATION_STEP = 2.0**-12
_UPDATE_DTYPE = np.dtype([("row", "<i4"), ("units", "<i4", EMBEDDING_DIM + 1)])
_NUM_UPDATE_BUCKETS = 4096


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary of frequent `words`, with `counts` for each word followed by each hash bucket."""

    words: pd.Index
    counts: np.ndarray

    def rows(self, word_hashes: RaggedArray) -> RaggedArray:
        hashes = word_hashes.values.view(np.int64)
        token_ids = self.words.get_indexer(hashes)
        rare_indices = np.flatnonzero(token_ids < 0)
        token_ids[rare_indices] = len(self.words) + hashes[rare_indices] % (
            len(self.counts) - len(self.words)
        )
        return RaggedArray(token_ids, word_hashes.offsets)

    def windows(self, token_ids: RaggedArray) -> np.ndarray:
        return np.column_stack(
            [token_ids.shifted(offset, len(self.counts)) for offset in CONTEXT_OFFSETS]
        )


@dataclass(frozen=True)
class MaskedModel:
    lexicon: Lexicon
    network: WindowNetwork
    rare_counts: DataFrame


def train_masked_model(
    docs: DataFrame,
    rounds: int = 4,
    max_vocab_size: int = 1 << 17,
    max_hash_buckets: int = 1 << 16,
) -> MaskedModel:
    """Build the vocabulary from word counts, then train the network for one epoch.

    Up to `max_vocab_size` of the most frequent words get their own embedding row; the rest share at
    most `max_hash_buckets` rows. Documents are hash-partitioned into `rounds` training rounds, and
    each round into shards. Every shard trains a copy of the current network, and each row's updates
    are averaged over the shards that updated it. The model is therefore independent of the input
    partitioning.
    """
    partial_counts = map_text_slices(
        docs.select("text"), _count_words, "word long, n long"
    )
    word_counts = stage(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    lexicon, rare_counts = _build_lexicon(word_counts, max_vocab_size, max_hash_buckets)
    network = WindowNetwork.untrained(len(CONTEXT_OFFSETS), lexicon.counts)
    num_shards = math.ceil(math.sqrt(lexicon.counts.sum() / rounds / TOKENS_PER_SHARD))
    hashed_df = docs.selectExpr(
        "text", "shiftrightunsigned(xxhash64(doc_id, text), 1) AS draw"
    )
    for round_index in range(rounds):
        round_df = hashed_df.filter(f"draw % {rounds} = {round_index}")
        round_df = round_df.repartitionById(
            num_shards, F.expr(f"int(draw div {rounds} % {num_shards})")
        )
        _train_round(round_df.sortWithinPartitions("draw"), lexicon, network)
    return MaskedModel(lexicon, network, rare_counts)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` (sum of natural logs) and `perplexity` per row.

    The full text is tokenized into lower-cased words and runs of punctuation. Unseen words are
    assigned a count of 1. Null or empty text has a log-likelihood of 0 and a null perplexity.
    Duplicate rows are preserved, and empty input produces empty output. Other columns are ignored,
    regardless of their names.
    """
    lexicon, network = model.lexicon, model.network

    def score_batch(texts: pa.Array) -> pa.Array:
        word_hashes = _words(texts)
        token_ids = lexicon.rows(word_hashes)
        log_probs = network.log_chances(lexicon.windows(token_ids), token_ids.values)
        is_rare = token_ids.values >= len(lexicon.words)
        log_probs[is_rare] -= np.log(lexicon.counts[token_ids.values[is_rare]])
        columns = (
            word_hashes.sizes(),
            word_hashes.sums(log_probs),
            word_hashes.where(is_rare).to_arrow(),
        )
        return pa.StructArray.from_arrays(columns, ["n_tokens", "known_part", "rare"])

    scores = apply_text_udf(
        docs, score_batch, "n_tokens long, known_part double, rare array<long>"
    )
    scored_df = docs.select("doc_id", scores.alias("scores")).select(
        "doc_id", "scores.*"
    )
    scored_df = stage(scored_df.withColumn("row", F.monotonically_increasing_id()))
    rare_log_counts = (
        lookup_join(
            scored_df.select("row", F.explode("rare").alias("word")),
            model.rare_counts,
            "word",
        )
        .groupBy("row")
        .agg(F.sum(F.log("n")).alias("rare_part"))
    )
    return (
        scored_df.join(rare_log_counts, "row", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "known_part + coalesce(rare_part, 0) AS log_likelihood",
        )
        .withColumn("perplexity", F.expr("exp(try_divide(-log_likelihood, n_tokens))"))
    )


def _words(texts: pa.Array) -> RaggedArray:
    return tokens(texts, punctuation=True).hashes()


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        word_counts = pa.array(
            _words(batch["text"]).values.view(np.int64)
        ).value_counts()
        yield pa.record_batch(word_counts.flatten(), ["word", "n"])


def _build_lexicon(
    word_counts: DataFrame, max_vocab_size: int, max_hash_buckets: int
) -> tuple[Lexicon, DataFrame]:
    """Return the lexicon and rare-word counts, splitting at a power-of-two frequency threshold."""
    bit_length = F.length(F.bin("n"))
    histogram = dict(word_counts.groupBy(bit_length).count().collect())
    cutoff = next(
        c
        for c in range(65)
        if sum(n for bits, n in histogram.items() if bits >= c) <= max_vocab_size
    )
    vocab = word_counts.filter(bit_length >= cutoff).toArrow()
    rare_df = word_counts.filter(bit_length < cutoff)
    vocab = vocab.sort_by([("n", "descending"), ("word", "ascending")])
    # Four buckets per rare word avoid most collisions. Counts start at 1 to cover unseen words.
    bucket_counts = np.ones(
        np.clip(4 * (sum(histogram.values()) - len(vocab)), 2, max_hash_buckets),
        np.int64,
    )
    bucket_totals = (
        rare_df.groupBy(F.pmod("word", F.lit(len(bucket_counts)))).sum("n").toArrow()
    )
    bucket_counts[bucket_totals[0].to_numpy()] += bucket_totals[1].to_numpy()
    lexicon = Lexicon(
        pd.Index(vocab["word"].to_numpy()), np.append(vocab["n"], bucket_counts)
    )
    return lexicon, rare_df.filter("n > 1")


def _train_round(
    sharded_df: DataFrame, lexicon: Lexicon, network: WindowNetwork
) -> None:
    """Train one replica per partition, then shuffle, average and apply only the changed rows."""

    def train_partition(batches: Batches) -> Batches:
        replica = network.copy()
        for batch in batches:
            token_ids = lexicon.rows(_words(batch["text"]))
            replica.learn(lexicon.windows(token_ids), token_ids.values)
        updates = np.column_stack(
            [replica.rows - network.rows, replica.scales - network.scales]
        )
        updated_rows = np.flatnonzero(updates.any(1))
        yield _pack_updates(updated_rows, updates[updated_rows] / _QUANTIZATION_STEP)

    num_rows = len(network.rows)
    schema = "piece long, changes binary"

    def average_updates(batches: Batches) -> Batches:
        sums = np.zeros((num_rows, EMBEDDING_DIM + 1), np.int64)
        counts = np.zeros(num_rows, np.int64)
        for updates in (_unpack_updates(batch["changes"]) for batch in batches):
            np.add.at(counts, updates["row"], 1)
            for column, deltas in zip(sums.T, updates["units"].T):
                np.add.at(column, updates["row"], deltas.astype(np.int64))
        updated_rows = np.flatnonzero(counts)
        yield _pack_updates(
            updated_rows, sums[updated_rows] / counts[updated_rows, None]
        )

    means = (
        map_text_slices(sharded_df, train_partition, schema)
        .repartition("piece")
        .mapInArrow(average_updates, schema)
    )
    for updates in map(_unpack_updates, means.toArrow()["changes"].chunks):
        network.rows[updates["row"]] += (
            updates["units"][:, :EMBEDDING_DIM] * _QUANTIZATION_STEP
        )
        network.scales[updates["row"]] += (
            updates["units"][:, EMBEDDING_DIM] * _QUANTIZATION_STEP
        )


def _pack_updates(row_ids: np.ndarray, deltas: np.ndarray) -> pa.RecordBatch:
    """Serialize updates by row ID modulo the bucket count, spreading frequent and rare rows evenly."""
    order = np.argsort(row_ids % _NUM_UPDATE_BUCKETS)
    updates = np.empty(len(row_ids), _UPDATE_DTYPE)
    updates["row"], updates["units"] = row_ids[order], np.rint(deltas[order])
    bucket_ids, starts = np.unique(
        updates["row"] % _NUM_UPDATE_BUCKETS, return_index=True
    )
    packed = pa.array(
        [bucket.tobytes() for bucket in np.split(updates, starts)[1:]], pa.binary()
    )
    return pa.record_batch({"piece": bucket_ids.astype(np.int64), "changes": packed})


def _unpack_updates(pieces: pa.Array) -> np.ndarray:
    return to_utf8_bytes(pieces).values.view(_UPDATE_DTYPE)
