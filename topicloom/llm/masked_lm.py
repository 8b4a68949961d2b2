"""Document scoring by masked pseudo-likelihood: how well each token is predicted from its left and right context.

All corpus tokens are ranked by frequency, and the network predicts ranks. The ranks of the most frequent tokens are
broadcast. A context window around any other token gets its rank from a join and is then processed the same way, so the
broadcast size doesn't affect scores. As context, the top-ranked tokens each have their own embedding, and the others
share hash buckets.

Tokens are runs of letters and digits or of punctuation, with A-Z lowercased, and are identified by a 64-bit hash.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.arrays import (
    GOLDEN_RATIO_64,
    filtered_offsets,
    counts_to_offsets,
    ranges,
    run_offsets,
    scramble,
    segment_sums,
)
from topicloom.llm.descent import AdamOptimiser
from topicloom.llm.documents import deduplicate_by_id, select_texts
from topicloom.llm.texts import TextBuffer, chunk_batches
from topicloom.llm.window_network import WindowNetwork, rank_classes
from topicloom.llm.word_counts import preaggregate_word_counts
from topicloom.operators.running import with_running_total
from topicloom.operators.skew import find_hot_keys, salted_join, ensure_min_partitions
from topicloom.session import checkpoint_and_clean_shuffles

BROADCAST_TOKENS = 500_000
DEFAULT_OPTIMISER = AdamOptimiser(
    rate=0.025, batch_size=2_048, epochs=1, shard_examples=1 << 19
)

_TOKENS_PER_BATCH = 1_024
_PASSAGE_TOKENS = 1_024
_RARE_COLUMN_DDL = "rare array<struct<word: long, context: binary>>"
_BYTE_CLASSES = bytes(
    0 if chr(byte) in string.whitespace else 2 if chr(byte) in string.punctuation else 1
    for byte in range(256)
)


@dataclass(frozen=True)
class MaskedModel:
    """The network with its ``weights``, the ``vocabulary`` with counts and ranks, and the broadcast ``common`` tokens."""

    network: WindowNetwork
    weights: np.ndarray
    vocabulary: DataFrame
    common: Broadcast

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_tokens``, summed ``log_likelihood`` and ``pseudo_perplexity``.

        Every token is scored, without truncation, using natural logs. Out-of-vocabulary tokens share the last rank. A
        null or blank text has no tokens, zero log-likelihood and null perplexity. Null and duplicate ids are resolved
        by ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
        """
        network, weights = self.network, self.weights

        @F.arrow_udf("double")
        def log_probability(examples: pa.Array) -> pa.Array:
            return pa.array(
                _log_probabilities(
                    network, weights, TextBuffer.of(examples).data.view(network.example)
                )
            )

        score_batches = partial(_score_texts, network, weights, self.common)
        schema = f"doc_id long, n_tokens long, known double, {_RARE_COLUMN_DDL}"
        scored = checkpoint_and_clean_shuffles(
            ensure_min_partitions(select_texts(deduplicate_by_id(docs))).mapInArrow(
                score_batches, schema
            )
        )
        rare_scores = _join_rare_token_ranks(
            scored, "doc_id", self.vocabulary, None
        ).withColumn("log", log_probability("examples"))
        totals = scored.join(
            rare_scores.groupBy("doc_id").agg(F.sum("log").alias("rest")),
            "doc_id",
            "left",
        )
        totals = totals.selectExpr(
            "doc_id", "n_tokens", "known + coalesce(rest, 0D) AS log_likelihood"
        )
        return totals.withColumn(
            "pseudo_perplexity", F.expr("exp(-try_divide(log_likelihood, n_tokens))")
        )


def fit_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    mask_rate: float = 0.15,
    averagings: int = 8,
    descent: AdamOptimiser = DEFAULT_OPTIMISER,
    broadcast_tokens: int = BROADCAST_TOKENS,
) -> MaskedModel:
    """Build a frequency-ranked vocabulary, and train the network on a ``mask_rate`` fraction of each text's positions.

    The data is split across ``averagings`` training rounds, and the shards' weights are averaged after each. The model
    depends only on the ids and texts, not on their partitioning. Ties in token count are broken by hash.

    Texts are never truncated, and null or blank ones contribute nothing. Null and duplicate ids are resolved by
    ``deduplicate_by_id``, and other columns are ignored. If fitted on empty input, the model treats every token as
    out-of-vocabulary, with probability 1.
    """
    if network.inputs + network.buckets > 1 << 16:
        raise ValueError(
            "The network's inputs and buckets must be at most 65,536 together."
        )
    texts = ensure_min_partitions(select_texts(deduplicate_by_id(docs)))
    counts = (
        texts.mapInArrow(_count_tokens, "word long, count long")
        .groupBy("word")
        .agg(F.expr("-sum(count) rarity"))
    )
    ranked = with_running_total(
        checkpoint_and_clean_shuffles(counts), "1", ["rarity", "word"]
    )
    vocabulary = checkpoint_and_clean_shuffles(
        ranked.selectExpr("word", "-rarity AS count", "before + 1 AS rank")
    )
    is_common = F.col("rank") <= max(broadcast_tokens, network.inputs)
    top_tokens = (
        vocabulary.where(is_common).select("word", "rank").toArrow().sort_by("rank")
    )
    common = docs.sparkSession.sparkContext.broadcast(np.asarray(top_tokens["word"]))

    by_rank_class = vocabulary.groupBy(
        F.expr("length(bin(rank))"), F.expr("left(bin(rank), 2)")
    )
    *_, max_ranks, class_counts = map(
        np.asarray, by_rank_class.agg(F.max("rank"), F.sum("count")).toArrow().columns
    )
    network = replace(network, tokens=int(max_ranks.max(initial=0)) + 1)
    weights = network.initial_weights(
        np.bincount(
            rank_classes(np.append(max_ranks, network.tokens))[0], [*class_counts, 0]
        )
    )

    schema = f"lot long, examples binary, {_RARE_COLUMN_DDL}"
    masked = checkpoint_and_clean_shuffles(
        texts.mapInArrow(
            partial(_build_masked_examples, network, common, mask_rate), schema
        )
    )
    rare_examples = _join_rare_token_ranks(
        masked,
        "lot",
        vocabulary,
        find_hot_keys(vocabulary.where(~is_common), "word", "count"),
    )
    examples = masked.drop("rare").union(checkpoint_and_clean_shuffles(rare_examples))
    for round_index in range(averagings):
        weights = replace(
            descent, rate=descent.rate * (1 - round_index / averagings)
        ).run(
            examples.where(f"pmod(lot, {averagings}) = {round_index}"),
            int(class_counts.sum() * mask_rate / averagings),
            network.example.itemsize,
            lambda data: data.view(network.example),
            lambda current_weights, batch, _: network.gradient(current_weights, batch),
            weights,
        )
    return MaskedModel(network, weights, vocabulary, common)


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise the texts and return each token's hash (its ``word`` value) and the token offsets of each text."""
    texts = TextBuffer.of(pc.ascii_lower(column))
    hashes, offsets = texts.word_hashes(texts.translated(_BYTE_CLASSES))
    return hashes.view(np.int64), offsets


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return preaggregate_word_counts(
        pa.array(token_hashes(batch["text"])[0]) for batch in chunk_batches(batches)
    )


def _join_rare_token_ranks(
    rows: DataFrame, id_column: str, vocabulary: DataFrame, hot_keys: list[int] | None
) -> DataFrame:
    """Append the target token's rank to each ``rare`` context window, using 0 for out-of-vocabulary tokens."""
    windows = salted_join(
        rows.selectExpr(id_column, "inline(rare)"),
        vocabulary,
        "word",
        "left",
        [id_column],
        hot_keys,
    )
    return windows.selectExpr(
        id_column,
        "concat(context, unhex(lpad(hex(ifnull(rank, 0L)), 16, '0'))) AS examples",
    )


class _ContextWindows:
    """The tokens of a batch of texts, laid out so that a window past either end of a text reads a padding token."""

    def __init__(self, column: pa.Array, network: WindowNetwork, common: pd.Index):
        self._network, (self._hashes, self.offsets) = network, token_hashes(column)
        self._ranks, lengths = common.get_indexer(self._hashes) + 1, np.diff(
            self.offsets
        )
        starts = counts_to_offsets(lengths + network.reach) + network.reach
        bucket_ids = network.inputs + self._hashes % network.buckets
        self._places = ranges(starts[:-1], lengths)
        self._inputs = np.zeros(starts[-1], np.uint16)
        self._inputs[self._places] = np.where(
            (self._ranks == 0) | (self._ranks >= network.inputs),
            bucket_ids,
            self._ranks,
        )

    def split(
        self, token_indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Split token segments into common-token examples, their offsets, and a list of rare-token windows for each."""
        examples = np.empty(len(token_indices), self._network.example)
        positions = self._places[token_indices]
        radius = self._network.reach
        for column, shift in enumerate([*range(-radius, 0), *range(1, radius + 1)]):
            examples["context"][:, column] = self._inputs[positions + shift]
        examples["rank"] = ranks = self._ranks[token_indices]
        rare_indices = np.flatnonzero(ranks == 0)
        rare_offsets = filtered_offsets(ranks == 0, offsets)
        contexts = _as_bytes(
            examples["context"][rare_indices], np.arange(len(rare_indices) + 1)
        )
        rare_windows = pa.StructArray.from_arrays(
            [self._hashes[token_indices[rare_indices]], contexts], ["word", "context"]
        )
        return (
            examples.compress(ranks > 0),
            offsets - rare_offsets,
            pa.ListArray.from_arrays(rare_offsets, rare_windows),
        )


def _as_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return TextBuffer(
        np.frombuffer(values.tobytes(), np.uint8), offsets * values[:1].nbytes
    ).to_arrow()


def _build_masked_examples(
    network: WindowNetwork,
    common: Broadcast,
    rate: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield masked training examples, one row per passage, so that a long text doesn't skew a single shard."""
    common_index = pd.Index(common.value)
    for batch in chunk_batches(batches):
        windows = _ContextWindows(batch["text"], network, common_index)
        seeds = np.repeat(
            scramble(np.asarray(batch["doc_id"]).view(np.uint64) + GOLDEN_RATIO_64),
            np.diff(windows.offsets),
        )
        positions = ranges(0, np.diff(windows.offsets)).view(np.uint64)
        masked_indices = np.flatnonzero(
            scramble(seeds - (positions + 1) * GOLDEN_RATIO_64) >> 32 < rate * 2**32
        )
        passage_ids = scramble(
            seeds[masked_indices]
            + positions[masked_indices] // _PASSAGE_TOKENS * GOLDEN_RATIO_64
        ).view(np.int64)
        examples, offsets, rare_windows = windows.split(
            masked_indices, passage_offsets := run_offsets(passage_ids)
        )
        yield pa.record_batch(
            {
                "lot": passage_ids[passage_offsets[:-1]],
                "examples": _as_bytes(examples, offsets),
                "rare": rare_windows,
            }
        )


def _log_probabilities(
    network: WindowNetwork, weights: np.ndarray, examples: np.ndarray
) -> np.ndarray:
    log_probs = np.empty(len(examples))
    for start in range(0, len(examples), _TOKENS_PER_BATCH):
        batch = examples[start : start + _TOKENS_PER_BATCH].copy()
        batch["rank"][batch["rank"] == 0] = network.tokens
        log_probs[start : start + len(batch)] = network.log_probabilities(
            weights, batch
        )
    return log_probs


def _score_texts(
    network: WindowNetwork,
    weights: np.ndarray,
    common: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    common_index = pd.Index(common.value)
    for batch in chunk_batches(batches):
        windows = _ContextWindows(batch["text"], network, common_index)
        examples, offsets, rare_windows = windows.split(
            np.arange(windows.offsets[-1]), windows.offsets
        )
        common_scores = segment_sums(
            _log_probabilities(network, weights, examples), offsets
        )
        n_tokens = np.diff(windows.offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "known": common_scores,
                "rare": rare_windows,
            }
        )
