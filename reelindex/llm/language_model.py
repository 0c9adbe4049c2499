"""Score whole documents with a recurrent language model trained on the corpus itself.

Tokens are words (split on ASCII whitespace, with A to Z lowercased) plus one end token per document.

- **Counts.** Exact counts of all training words are stored in a table that is never collected to the driver.
- **Symbols.** The network (``gru``) has a dedicated symbol for each frequent word and maps other words to
  a symbol for their suffix. A shared symbol's probability is divided among its words by smoothed count, so
  every word has a probability, even if unseen in training.
- **Training.** Training documents are hash-partitioned into shards. In each round, every shard trains a
  replica of the network and the weights are averaged (McDonald, Hall and Mann 2010). Cluster size and input
  partitioning affect the model only through rounding, unless a single id has more rows than a shard.
- **Scoring.** A single pass runs the network over each full document. Counts for the most common
  words are broadcast with the network, and long-tail counts are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    substring,
    when,
    xxhash64,
)

from reelindex.llm.corpus import prepare_texts
from reelindex.llm.gru import END, Gru
from reelindex.llm.ragged import (
    append_to_each,
    to_list_array,
    filter_lists,
    list_lengths,
    split_words,
    sum_per_list,
)
from reelindex.llm.workers import BatchColumns, map_batches, map_texts, share, slices
from reelindex.operators.skew import salted_join
from reelindex.storage.scratch import materialize

# Additive smoothing constant, applied to every count including that of unseen words.
_SMOOTHING = 0.5
_SUFFIX_BYTES = 2
# Longer words stay in the counts table, which bounds the broadcast size.
_MAX_COMMON_WORD_LENGTH = 32
# Fan-in of the tree aggregation over model replicas. Limits how many a task reads or the driver collects.
_COPIES_PER_SUM = 16
# Any id outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_IDS = 1000
# Limits the text a task holds in memory. Word counting and the network both benefit from large batches.
_MAX_BATCH_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    Attributes:
        hidden: Dimension of the hidden state and the embeddings.
        words, endings: Maximum number of whole-word symbols, and of suffix symbols for the remaining words.
        min_count: Minimum frequency for a word to get its own symbol.
        classes: Number of classes in the output softmax.
        window: Number of steps for truncated backpropagation through time.
        lanes: Maximum batch size, i.e. the number of sequences of a shard processed in parallel.
        min_updates: Small shards use a smaller batch size to reach this many gradient updates.
        shard_tokens: Approximate number of tokens per shard.
        rounds: Number of weight-averaging rounds. The first uses one shard, and later rounds progressively more.
        common_words: Maximum number of word counts to broadcast. Does not affect the scores.
    """

    hidden: int = 16
    words: int = 1536
    endings: int = 255
    min_count: int = 4
    classes: int = 24
    window: int = 16
    lanes: int = 512
    min_updates: int = 120
    learning_rate: float = 0.03
    shard_tokens: int = 1_000_000
    rounds: int = 3
    common_words: int = 1 << 19


@dataclass(frozen=True)
class SymbolTable:
    """Symbol ids for the end token, then for ``words``, ``endings`` and a catch-all, by descending frequency.

    Attributes:
        numbers: Symbol id of each word, then of each suffix, then of the catch-all.
        masses: Total smoothed count of the tokens mapped to each symbol.
    """

    words: pa.Array
    endings: pa.Array
    numbers: np.ndarray
    masses: np.ndarray

    def read(
        self, batch: pa.RecordBatch
    ) -> tuple[pa.ListArray, pa.ListArray, np.ndarray]:
        """Encode each ``text`` as (symbol ids plus ``END``, out-of-vocabulary words, their summed log10 masses)."""
        symbols, oov_words, log_masses = zip(
            *(self._read(split_words(chunk["text"])) for chunk in slices(batch))
        )
        return (
            pa.concat_arrays(symbols),
            pa.concat_arrays(oov_words),
            np.concatenate(log_masses),
        )

    def _read(
        self, words: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray, np.ndarray]:
        indices = _lookup_indices(words.flatten(), self.words).copy()
        is_oov = indices == len(self.words)
        oov = filter_lists(words, is_oov)
        suffix_indices = len(self.words) + _lookup_indices(
            pc.binary_slice(oov.flatten(), -_SUFFIX_BYTES), self.endings
        )
        indices[is_oov] = suffix_indices
        symbols = append_to_each(
            to_list_array(self.numbers.take(indices), list_lengths(words)), END
        )
        return (
            symbols,
            oov,
            sum_per_list(oov, np.log10(self.masses[self.numbers]).take(suffix_indices)),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the word counts of its training corpus.

    Attributes:
        counts: Every training ``word``, as bytes, with its ``count``.
        common: Size-limited subset of ``counts`` that is broadcast.
        documents, tokens, distinct_tokens: Training corpus statistics. Token counts include end tokens.
    """

    network: Gru
    symbols: SymbolTable
    counts: DataFrame
    common: pa.Table
    documents: int
    tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row, including duplicates and rows with a null id.

        Returns:
            ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (smoothed unigram log10
            probability) and ``score`` (log10 probability under the model). Null or empty text is scored as
            a single end token. Other input columns are ignored, and empty input returns no rows.
        """
        scored = materialize(
            self._score_with_common_words(docs).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        rare_words = scored.select("row", explode("rare_words").alias("word"))
        hits = salted_join(rare_words, self.counts, "word", spread_by="row").groupBy(
            "row"
        )
        hits = hits.agg(
            F.count("*").alias("known"),
            F.sum(log10(1 + col("count") / _SMOOTHING)).alias("gain"),
        )
        return (
            scored.join(hits, "row", "left")
            .fillna({"known": 0, "gain": 0.0})
            .selectExpr(
                "doc_id",
                "n_tokens",
                "n_known + known AS n_known",
                "base_score + gain AS base_score",
                "score + gain AS score",
            )
        )

    def _score_with_common_words(self, docs: DataFrame) -> DataFrame:
        """Score documents using only the broadcast counts, treating all ``rare_words`` as unseen."""
        broadcast_model = share(
            docs.sparkSession, (self.network, self.symbols, self.common)
        )
        num_end_tokens = self.documents
        log_total = math.log10(self.tokens + _SMOOTHING * (self.distinct_tokens + 1))

        def score_batch(batch: pa.RecordBatch) -> BatchColumns:
            network, symbols, common = broadcast_model.value
            tokens, oov, log_masses = symbols.read(batch)
            counts = np.append(common["count"].to_numpy(), 0).take(
                _lookup_indices(oov.flatten(), common["word"])
            )
            rare_words = filter_lists(oov, counts == 0)
            oov_scores = sum_per_list(oov, np.log10(counts + _SMOOTHING)) - log_masses

            symbol_ids = tokens.flatten().to_numpy()
            lengths = list_lengths(tokens)
            unigram_scores = sum_per_list(
                tokens, (np.log10(symbols.masses) - log_total)[symbol_ids]
            )
            gru_scores = network.log_likelihoods(symbol_ids, lengths) / math.log(10)
            num_known = lengths - list_lengths(rare_words) - (num_end_tokens == 0)
            return (
                batch["doc_id"],
                lengths,
                num_known,
                unigram_scores + oov_scores,
                gru_scores + oov_scores,
                rare_words,
            )

        schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare_words array<binary>"
        return map_texts(prepare_texts(docs), score_batch, schema, _MAX_BATCH_BYTES)


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train on the full text of every row, including duplicates. Empty input returns an untrained model."""
    texts = prepare_texts(docs)
    counts = materialize(_count_words(texts))
    num_docs = docs.count()
    # Safe to collect: there are at most sqrt(2 * tokens) distinct counts.
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    num_tokens = num_docs + sum(count * num_words for count, num_words in histogram)
    num_distinct_tokens = (num_docs > 0) + sum(num_words for _, num_words in histogram)

    cumulative_words = accumulate(num_words for _, num_words in histogram)
    cutoff = next(
        (
            count
            for (count, _), total in zip(histogram, cumulative_words)
            if total > settings.common_words
        ),
        0,
    )
    short_words = counts.filter(length("word") <= _MAX_COMMON_WORD_LENGTH)
    common = short_words.filter(col("count") > cutoff).toArrow()

    symbols = _build_symbol_table(counts, short_words, num_docs, settings)
    network = Gru.untrained(symbols.masses, settings.hidden, settings.classes)
    num_shards = math.ceil(num_tokens / settings.shard_tokens)
    sharded_df = assign_training_shards(texts, num_shards)
    bounds = {
        math.ceil(num_shards ** (i / (settings.rounds - 1)))
        for i in range(settings.rounds - 1)
        if num_shards
    }
    for round_num, (start, end) in enumerate(
        pairwise(sorted({0, *bounds, num_shards})), start=1
    ):
        round_df = sharded_df.filter(col("shard").between(start, end - 1))
        network = _train_round(
            network,
            symbols,
            round_df,
            end - start,
            settings.learning_rate / round_num,
            settings,
        )
    return LanguageModel(
        network, symbols, counts, common, num_docs, num_tokens, num_distinct_tokens
    )


def assign_training_shards(texts: DataFrame, num_shards: int) -> DataFrame:
    """Add a ``shard`` column and a within-shard sort key, ``draw``, both from a hash of the row's id and text.

    Rows with a hot id (including null) may all be identical, so they are salted by input position to avoid skew.
    """
    hash_cols = [col("doc_id"), col("text")]
    key_expr = "xxhash64(doc_id)"
    if num_shards > 1:
        top_keys, num_rows = texts.selectExpr(
            f"approx_top_k({key_expr}, {_MAX_HOT_IDS})", "count(*)"
        ).first()
        if hot_keys := [
            key
            for key, count in top_keys
            if count > max(1, num_rows / min(num_shards, _MAX_HOT_IDS))
        ]:
            hash_cols.append(
                when(expr(key_expr).isin(hot_keys), monotonically_increasing_id())
            )
    return texts.withColumn("draw", xxhash64(*hash_cols)).withColumn(
        "shard", pmod("draw", lit(num_shards))
    )


def _lookup_indices(
    values: pa.Array, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``len(value_set)`` if it is missing."""
    return pc.index_in(values, value_set).fill_null(len(value_set)).to_numpy()


def _count_words(texts: DataFrame) -> DataFrame:
    """Count words, pre-aggregating each batch so that frequent words don't skew the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> BatchColumns:
        words = pa.table(
            {
                "word": pa.chunked_array(
                    [split_words(chunk["text"]).flatten() for chunk in slices(batch)]
                )
            }
        )
        counts = words.group_by("word", use_threads=False).aggregate(
            [([], "count_all")]
        )
        return counts["word"].combine_chunks(), counts["count_all"].combine_chunks()

    partial_counts = map_texts(
        texts.select("text"), count_batch, "word binary, count long", _MAX_BATCH_BYTES
    )
    return (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _build_symbol_table(
    counts: DataFrame, eligible: DataFrame, num_docs: int, settings: ModelSettings
) -> SymbolTable:
    vocab = (
        eligible.filter(col("count") >= settings.min_count)
        .orderBy(desc("count"), "word")
        .take(settings.words)
    )
    word_masses = {bytes(word): count + _SMOOTHING for word, count in vocab}
    suffix_col = substring("word", -_SUFFIX_BYTES, _SUFFIX_BYTES)
    suffix_totals = counts.groupBy(suffix_col).agg(F.sum(col("count") + _SMOOTHING))
    oov_masses = {bytes(suffix): mass for suffix, mass in suffix_totals.collect()}
    for word, mass in word_masses.items():
        oov_masses[word[-_SUFFIX_BYTES:]] -= mass
    ranked_suffixes = sorted(
        filter(oov_masses.get, oov_masses),
        key=lambda suffix: (-oov_masses[suffix], suffix),
    )
    # Each shared symbol also reserves smoothing mass for one unseen word.
    suffix_masses = {
        suffix: oov_masses.pop(suffix) + _SMOOTHING
        for suffix in ranked_suffixes[: settings.endings]
    }

    masses = np.array(
        [
            *word_masses.values(),
            *suffix_masses.values(),
            sum(oov_masses.values()) + _SMOOTHING,
        ]
    )
    order = np.argsort(-masses, kind="stable")
    return SymbolTable(
        words=pa.array(word_masses, pa.binary()),
        endings=pa.array(suffix_masses, pa.binary()),
        numbers=(np.argsort(order) + 1).astype(np.min_scalar_type(len(masses))),
        masses=np.append(num_docs + _SMOOTHING, masses[order]),
    )


def _train_round(
    network: Gru,
    symbols: SymbolTable,
    df: DataFrame,
    num_shards: int,
    learning_rate: float,
    settings: ModelSettings,
) -> Gru:
    """Train one replica per ``shard`` and return the average of the replicas, weighted by token count."""
    broadcast_model = share(df.sparkSession, (network, symbols))

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, symbols = broadcast_model.value
        num_tokens = 0
        for batch in _rebatch_shard(batches):
            ids = symbols.read(batch.sort_by("draw"))[0].flatten().to_numpy()
            batch_size = min(
                settings.lanes,
                math.ceil(len(ids) / (settings.window * settings.min_updates)),
            )
            network = network.trained(ids, batch_size, settings.window, learning_rate)
            num_tokens = num_tokens + len(ids)
        yield pa.record_batch(
            {
                "sum": [
                    (
                        num_tokens * np.append(network.weights.astype(np.float64), 1)
                    ).tobytes()
                ]
            }
        )

    def sum_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        total = sum(
            np.frombuffer(vector.as_buffer())
            for batch in batches
            for vector in batch["sum"]
        )
        if np.ndim(total):
            yield ([total.tobytes()],)

    # Use one partition per shard. Hash partitioning would give some tasks several shards and others none.
    partitioned_df = df.selectExpr(
        "int(shard) AS shard", "draw", "text"
    ).repartitionById(num_shards, "shard")
    partial_sums = partitioned_df.groupBy("shard").applyInArrow(
        train_shard, "sum binary"
    )
    while num_shards > _COPIES_PER_SUM:
        num_shards = math.ceil(num_shards / _COPIES_PER_SUM)
        partial_sums = map_batches(
            partial_sums.repartition(num_shards), sum_weights, "sum binary"
        )
    sums = [np.frombuffer(row["sum"]) for row in partial_sums.collect()]
    broadcast_model.destroy()
    return (
        network.with_weights((sum(sums)[:-1] / sum(sums)[-1]).astype(np.float32))
        if sums
        else network
    )


def _rebatch_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a shard as a single batch, or as several if duplicate rows have made it much larger than expected."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(chunk.nbytes for chunk in buffered) > _MAX_BATCH_BYTES:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)
