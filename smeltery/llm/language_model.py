"""Text scoring with a trigram language model stored as sharded Elias-Fano tries.

No training trigram is pruned, so the model grows with the corpus and is never fully loaded by one
process. It is sharded by the middle word (the context), which co-locates everything needed to
smooth and score a trigram. Training shuffles each trigram to the task that builds its shard.
Scoring shuffles each token to a task that memory-maps the shard's file and looks the token up.

A word that is too frequent for one shard is split into several contexts, salted by a hash of the
preceding word. Salting only distributes its trigrams: its bigram counts are summed across all its
contexts before the tries are built. Each such bigram is stored in the contexts where it occurred,
and in a home context chosen by a hash of its second word. If a token's bigram is missing from its
own context, the lookup is forwarded to the home context.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
)

from smeltery.llm import parcels
from smeltery.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_row_indices,
    row_sums,
)
from smeltery.llm.frames import Batches, Columns, map_batches
from smeltery.llm.storage import create_empty_folder, open_input_file, written_whole
from smeltery.llm.trie import MergedCounts, Trie, continuation_counts, write_trie
from smeltery.llm.vocabulary import (
    Block,
    Unigrams,
    encode_blocks,
    build_vocabulary,
    unpack_blocks,
    build_word_blocks,
)
from smeltery.sources.files import HadoopFileSystem
from smeltery.sources.scratch import Materializer, materialize, workspace

MANIFEST = "model.json"

# Training tokens per shard. Building a trie takes about 200 bytes of task memory per token.
SHARD_TOKENS = 2**20

# A single context should take up at most 1 / _CONTEXTS_PER_SHARD of a shard.
_CONTEXTS_PER_SHARD = 4

# Log probabilities are summed in fixed point so that the result is independent of row order.
_FIXED_POINT_UNIT = 2.0**-20

# Approximate number of shards whose lookup results one task should aggregate.
_SHARDS_PER_COUNT_GROUP = 8

# Merged counts are shuffled with the trigrams, tagged by these sentinels in the first-word field.
_FOLLOWER, _CONTEXT = -1, -2


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, stored in ``folder`` as a vocabulary table and one trie file per shard."""

    folder: str
    unigrams: Unigrams
    shard_tokens: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a trained model from the folder ``path``."""
        fs = HadoopFileSystem(spark, path)
        manifest = json.loads(fs.read_text(f"{path}/{MANIFEST}"))
        folder = fs.qualified(path)
        return cls(
            folder,
            Unigrams.of(_read_vocabulary(spark, folder)),
            manifest["shard_tokens"],
        )

    @property
    def shards(self) -> int:
        """The number of shards, each stored as one trie."""
        return -(-self.unigrams.tokens // self.shard_tokens)

    @property
    def roots(self) -> int:
        """The maximum number of contexts per trie."""
        return -(-int(self._first_contexts[-1]) // max(self.shards, 1))

    @property
    def split_words(self) -> int:
        """The number of words salted into multiple contexts. These words have the lowest ids."""
        return int(self.unigrams.first_ids[np.count_nonzero(self._parts > 1)])

    def siblings(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each ``context``, return its word's first context and number of contexts."""
        bucket = self._first_contexts.searchsorted(context, "right") - 1
        num_splits = self._parts[bucket]
        return (
            context - (context - self._first_contexts[bucket]) % num_splits,
            num_splits,
        )

    def home(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return the sibling of each ``context`` that stores the follower ``word`` if any does."""
        first_context, num_splits = self.siblings(context)
        return first_context + mix64(word) % num_splits

    def trigrams(
        self, block: Block, mask: np.ndarray, payload: np.ndarray
    ) -> np.ndarray:
        """Build (shard, first word, root, word, ``payload``) records for the tokens in ``mask``.

        Each document is treated as left-padded with two end tokens. Tokens that follow an unknown
        word have no context and are skipped.
        """
        middle_ids = np.roll(block.ids, 1)
        first_ids = np.roll(middle_ids, 1)
        first_ids[block.bounds[:-1]] = block.ids[-1]
        indices = np.flatnonzero(mask & (middle_ids != self.unigrams.unknown_id))
        first_ids = first_ids[indices]
        middle_ids = middle_ids[indices]

        bucket = self.unigrams.step_of(middle_ids)
        num_splits = self._parts[bucket]
        context = (
            self._first_contexts[bucket]
            + (middle_ids - self.unigrams.first_ids[bucket]) * num_splits
        )
        root, shard = np.divmod(
            context + mix64(first_ids) % num_splits, max(self.shards, 1)
        )
        return np.stack([shard, first_ids, root, block.ids[indices], payload[indices]])

    @cached_property
    def _parts(self) -> np.ndarray:
        """The number of contexts per word, for each unigram frequency bucket."""
        return -(-self.unigrams.counts * _CONTEXTS_PER_SHARD // self.shard_tokens)

    @cached_property
    def _first_contexts(self) -> np.ndarray:
        return lengths_to_offsets(np.diff(self.unigrams.first_ids) * self._parts[:-1])


def train(
    docs: DataFrame, path: str, *, shard_tokens: int = SHARD_TOKENS
) -> LanguageModel:
    """Train a model on all documents and write it to ``path``, a new or empty folder.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended to each
    document. Null or empty text yields only the end token. Rows are not deduplicated.
    """
    with workspace(docs.sparkSession) as store:
        return _train_and_encode(docs, lit(True), path, shard_tokens, store)[0]


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row of ``doc_id`` and scores per document, including duplicates.

    ``score`` is the log10 probability of the text, and ``base_score`` is its log10 probability
    under a unigram model with add-one smoothing. ``n_known`` counts how many of its ``n_tokens``
    occur in the training text. A model trained on empty input contains only the unknown word and
    scores every text as 0.
    """
    with workspace(docs.sparkSession) as store:
        with workspace(docs.sparkSession) as temp_store:
            blocks = temp_store(build_word_blocks(docs, lit(False)))
            vocabulary = _read_vocabulary(docs.sparkSession, model.folder)
            encoded = store(
                encode_blocks(blocks, vocabulary, model.unigrams.unknown_id)
            )
        return materialize(_score_encoded_docs(encoded, model))


def train_and_score(
    docs: DataFrame,
    training_filter: Column,
    path: str,
    *,
    shard_tokens: int = SHARD_TOKENS,
) -> tuple[LanguageModel, DataFrame]:
    """:func:`train` on rows matching ``training_filter`` and :func:`score` all rows in one scan."""
    with workspace(docs.sparkSession) as store:
        model, encoded = _train_and_encode(
            docs, training_filter, path, shard_tokens, store
        )
        return model, materialize(_score_encoded_docs(encoded, model))


def _read_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    schema = "id bigint, word bigint, occurrences bigint"
    return spark.read.schema(schema).parquet(f"{folder}/vocabulary")


def _trie_file_name(shard: int) -> str:
    return f"trie-{shard:09d}.arrow"


def _train_and_encode(
    docs: DataFrame,
    training_filter: Column,
    path: str,
    shard_tokens: int,
    store: Materializer,
) -> tuple[LanguageModel, DataFrame]:
    """Train a model and return it with all documents as materialized blocks of token ids."""
    spark = docs.sparkSession
    folder = create_empty_folder(spark, path)
    with workspace(spark) as temp_store:
        blocks = temp_store(build_word_blocks(docs, training_filter))
        build_vocabulary(blocks).write.parquet(f"{folder}/vocabulary")
        vocabulary = _read_vocabulary(spark, folder)
        model = LanguageModel(folder, Unigrams.of(vocabulary), shard_tokens)
        encoded = store(encode_blocks(blocks, vocabulary, model.unigrams.unknown_id))
    with workspace(spark) as temp_store:
        payloads = _build_trigram_payloads(encoded, model, model.unigrams.unknown_id)
        if model.split_words:
            payloads = payloads.union(
                _build_merged_count_payloads(encoded, model, temp_store)
            )
        num_trigrams = (
            temp_store(_write_tries(payloads, model))
            .select(F.sum("trigrams"))
            .first()[0]
        )
    manifest = {
        "shard_tokens": shard_tokens,
        "shards": model.shards,
        "trigrams": num_trigrams or 0,
    }
    HadoopFileSystem(spark, folder).create_text(folder, MANIFEST, json.dumps(manifest))
    return model, encoded


def _build_trigram_payloads(
    encoded: DataFrame, model: LanguageModel, id_limit: int
) -> DataFrame:
    """Build shard payloads of the training trigrams whose middle word id is below ``id_limit``."""

    def to_records(batches: Batches) -> Iterator[np.ndarray]:
        for block in unpack_blocks(batches):
            is_training = np.repeat(block.is_training, np.diff(block.bounds))
            mask = is_training & np.roll(block.ids < id_limit, 1)
            yield model.trigrams(block, mask, np.ones_like(block.ids))

    return parcels.build_shard_payloads(encoded, to_records, model.shards, _sum_by_key)


def _build_merged_count_payloads(
    encoded: DataFrame, model: LanguageModel, store: Materializer
) -> DataFrame:
    """Build shard payloads of the :class:`MergedCounts` for each context of a split word."""

    def count_continuations(batches: Batches) -> Iterator[Columns]:
        for shard, record_batches in parcels.iter_shard_records(batches):
            _, *trigrams, _ = _accumulate_records(
                record_batches, width=5, limit=2 * model.shard_tokens
            )
            root, word, continuations = continuation_counts(trigrams)
            context = root * model.shards + shard
            first_context, num_splits = model.siblings(context)
            yield {
                "first": first_context,
                "last": first_context + num_splits - 1,
                "home": model.home(context, word),
                "word": word,
                "context": context,
                "n": continuations,
            }

    def to_records(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            context, kind, key, n = (column.to_numpy() for column in batch.columns)
            root, shard = np.divmod(context, model.shards)
            yield np.stack([shard, kind, root, key, n])

    split_payloads = parcels.repartition_by_shard(
        _build_trigram_payloads(encoded, model, model.split_words), model.shards
    )
    schema = (
        "first bigint, last bigint, home bigint, word bigint, context bigint, n bigint"
    )
    by_bigram = map_batches(split_payloads, count_continuations, schema).groupBy(
        "first", "last", "home", "word"
    )
    # Each preceding word maps to exactly one context, so the distinct counts are additive.
    total = F.sum("n").alias("n")
    bigrams = store(by_bigram.agg(total, collect_list("context").alias("contexts")))
    context_totals = bigrams.groupBy("first", "last").agg(
        count("*").alias("followers"), total
    )

    target_contexts = explode(array_union("contexts", array("home"))).alias("context")
    siblings = explode(sequence("first", "last"))
    merged = bigrams.select(target_contexts, lit(_FOLLOWER).alias("kind"), "word", "n")
    merged = merged.union(
        context_totals.select(siblings, lit(_CONTEXT), "followers", "n")
    )
    return parcels.build_shard_payloads(merged, to_records, model.shards)


def _write_tries(payloads: DataFrame, model: LanguageModel) -> DataFrame:
    """Build and write each shard's trie, returning its trigram count in ``trigrams``."""

    def write_shards(batches: Batches) -> Iterator[Columns]:
        for shard, record_batches in parcels.iter_shard_records(batches):
            records = _accumulate_records(
                record_batches, width=5, limit=2 * model.shard_tokens
            )
            followers, contexts = (
                records[2:, records[1] == kind] for kind in (_FOLLOWER, _CONTEXT)
            )
            merged = MergedCounts(followers, contexts)
            records = records[1:].compress(records[1] >= 0, axis=1)
            *trigrams, counts = records
            with written_whole(model.folder, _trie_file_name(shard)) as stream:
                unigram_fn = model.unigrams.probabilities
                num_trigrams = write_trie(
                    stream, model.roots, trigrams, counts, unigram_fn, merged
                )
            yield {"trigrams": [num_trigrams]}

    return map_batches(
        parcels.repartition_by_shard(payloads, model.shards),
        write_shards,
        "trigrams bigint",
    )


def _accumulate_records(
    record_batches: Iterator[np.ndarray], width: int, limit: int
) -> np.ndarray:
    """Concatenate batches, compacting with :func:`_sum_by_key` when records exceed ``limit``."""
    records = np.empty((width, 0), np.int64)
    for batch in record_batches:
        records = np.concatenate([records, batch], axis=1)
        if records.shape[1] > limit:
            records = _sum_by_key(records)
            limit = max(limit, 2 * records.shape[1])
    return records


def _sum_by_key(records: np.ndarray) -> np.ndarray:
    """Sum the last field of the records, grouping by all other fields."""
    hashes = np.zeros(records.shape[1], np.int64)
    for column in records[:-1]:
        hashes = mix64(hashes + column)
    records = records.take(hashes.argsort(), axis=1)
    is_new_key = np.ones(records.shape[1], bool)
    is_new_key[1:] = (records[:-1, 1:] != records[:-1, :-1]).any(axis=0)
    group_starts = np.flatnonzero(is_new_key)
    records[-1, group_starts] = row_sums(
        records[-1], np.r_[group_starts, len(is_new_key)]
    )
    return records.take(group_starts, axis=1)


def _score_encoded_docs(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document as its unigram score plus each token's log10 gain from its context."""
    unigrams = model.unigrams
    num_groups = model.shards // _SHARDS_PER_COUNT_GROUP + 1
    bigram_shape = model.roots, unigrams.unknown_id + 1

    def to_fixed_point(log_probs: np.ndarray) -> np.ndarray:
        return np.rint(log_probs / _FIXED_POINT_UNIT).astype(np.int64)

    def score_unigrams(batches: Batches) -> Iterator[Columns]:
        for block in unpack_blocks(batches):
            log_probs = np.log10(unigrams.probabilities(block.ids))
            yield {
                "row_no": block.first_row + np.arange(len(block.doc_ids)),
                "doc_id": block.doc_ids,
                "n_tokens": np.diff(block.bounds),
                "n_known": row_sums(block.ids != unigrams.unknown_id, block.bounds),
                "base_score": np.add.reduceat(log_probs, block.bounds[:-1]),
            }

    def to_records(batches: Batches) -> Iterator[np.ndarray]:
        for block in unpack_blocks(batches):
            yield model.trigrams(
                block, np.True_, block.first_row + offsets_to_row_indices(block.bounds)
            )

    def preaggregate_gains(row_no: np.ndarray, gains: np.ndarray) -> np.ndarray:
        row_starts = np.flatnonzero(np.diff(row_no, prepend=-1))
        group = mix64(row_no[row_starts] >> 10) % num_groups
        return np.stack(
            [
                group,
                row_no[row_starts],
                np.add.reduceat(to_fixed_point(gains), row_starts),
            ]
        )

    def lookup_trigrams(batches: Batches) -> Iterator[np.ndarray]:
        """Route gains to aggregation groups and missing bigrams to their home shards.

        Home shard ids are offset by ``num_groups`` to distinguish them from group ids.
        """
        for shard, record_batches in parcels.iter_shard_records(batches):
            with open_input_file(model.folder, _trie_file_name(shard)) as file:
                trie = Trie(file)
                for _, first_word, root, word, row_no in record_batches:
                    baseline = np.log10(unigrams.probabilities(word))
                    log_probs, bigram_log_probs, found = trie.search(
                        (first_word, root, word), baseline
                    )
                    missing = np.flatnonzero(~found)
                    context = root[missing] * model.shards + shard
                    home = model.home(context, word[missing])
                    forwarded = missing[home != context]
                    # Forwarded tokens get only the backoff weight here; the home shard adds the bigram term.
                    baseline[forwarded] = bigram_log_probs[forwarded]
                    yield preaggregate_gains(row_no, log_probs - baseline)
                    home_root, home_shard = np.divmod(
                        home[home != context], model.shards
                    )
                    bigram = np.ravel_multi_index(
                        (home_root, word[forwarded]), bigram_shape
                    )
                    yield np.stack([num_groups + home_shard, row_no[forwarded], bigram])

    def lookup_forwarded_bigrams(batches: Batches) -> Iterator[np.ndarray]:
        for shuffle_key, record_batches in parcels.iter_shard_records(batches):
            if shuffle_key < num_groups:
                yield _sum_by_key(
                    _accumulate_records(
                        record_batches, width=3, limit=parcels.RECORDS_PER_BATCH
                    )
                )
                continue
            with open_input_file(
                model.folder, _trie_file_name(shuffle_key - num_groups)
            ) as file:
                trie = Trie(file)
                for _, row_no, bigram in record_batches:
                    root, word = np.unravel_index(bigram, bigram_shape)
                    # An unknown first word forces a backoff to the bigram probability.
                    first_word = np.full_like(word, unigrams.unknown_id)
                    baseline = np.log10(unigrams.probabilities(word))
                    yield preaggregate_gains(
                        row_no,
                        trie.log_probabilities((first_word, root, word), baseline)
                        - baseline,
                    )

    def sum_gains(batches: Batches) -> Iterator[Columns]:
        for _, record_batches in parcels.iter_shard_records(batches):
            _, row_no, gain = _sum_by_key(
                _accumulate_records(
                    record_batches, width=3, limit=parcels.RECORDS_PER_BATCH
                )
            )
            yield {"row_no": row_no, "gain": gain}

    queries = parcels.rebalance_by_shard(
        parcels.build_shard_payloads(encoded, to_records, model.shards)
    )
    partial_results = parcels.rebalance_by_shard(
        parcels.build_shard_payloads(
            queries, lookup_trigrams, num_groups + model.shards
        )
    )
    gain_payloads = parcels.rebalance_by_shard(
        parcels.build_shard_payloads(
            partial_results, lookup_forwarded_bigrams, num_groups
        )
    )
    gains = map_batches(gain_payloads, sum_gains, "row_no bigint, gain bigint")
    total_gains = gains.groupBy("row_no").agg(
        (F.sum("gain") * _FIXED_POINT_UNIT).alias("gain")
    )
    schema = "row_no bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double"
    scores = map_batches(encoded, score_unigrams, schema).join(
        total_gains, "row_no", "left"
    )
    total_score = col("base_score") + coalesce("gain", lit(0.0))
    return scores.withColumn("score", total_score).drop("row_no", "gain")
