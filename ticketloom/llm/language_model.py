"""Train a smoothed n-gram language model on Spark, store it as sharded tries and use it to score texts.

With N tokens and a vocabulary of size V, the unigram probability is (count + 1) / (N + V + 1).
Higher orders are interpolated with it by absolute discounting.

Training shuffles each n-gram once, partitioned by its second-to-last word. One task then has all it
needs to smooth and encode a shard, except for cross-shard counts: unigram counts of rare words and
bigram counts of split words. A smaller shuffle aggregates those first. Scoring partitions each
token's n-gram the same way, so a task only opens the shards that it has requests for.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.llm.arrays import parent_indices
from ticketloom.llm.lexicon import (
    END_TOKEN_KEY,
    NO_WORD,
    Lexicon,
    open_lexicon,
    token_keys,
)
from ticketloom.llm.ngram_trie import open_shard
from ticketloom.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    Records,
    partial_sum_by_key,
    merge_record_batches,
    pack_records,
    sum_by_key,
    sum_consecutive_by_key,
    unpack_records,
)
from ticketloom.llm.smoothing import QUANTIZATION_STEP, smooth_shard
from ticketloom.llm.tasks import Columns, map_partitions, map_texts, shuffle_partitions
from ticketloom.llm.texts import keyed_texts
from ticketloom.session import materialize, new_scratch_path
from ticketloom.sources.files import Folder

# Below 1, so that an n-gram seen only once keeps some probability mass.
DISCOUNT = 0.75
# Approximate number of training tokens per shard. A shard takes about six bytes per token.
SHARD_TOKENS = 750_000
# Maximum number of words identified by frequency rank. The lookup table takes up to 44 bytes per word.
RANKED_WORDS = 2**19

_SUM_COLUMNS = ["copies", "n_tokens", "n_known", "steps", "word_score"]
# A prime, so that evenly spaced ids still spread over all buckets.
_BUCKET_HASH_MODULUS = 1_000_003
# There are far fewer cross-shard counts than n-grams, so fewer tasks aggregate them.
_SHARDS_PER_AGGREGATION_BUCKET = 4


@dataclass(frozen=True)
class LanguageModel:
    """Metadata of a stored model. ``tokens`` is the training token count and ``distinct`` the vocabulary size."""

    folder: str
    order: int
    discount: float
    shards: int
    tokens: int
    distinct: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model written to ``folder`` by a completed :func:`train_language_model` run."""
        model_dir = Folder(spark, folder)
        return cls(
            **json.loads(model_dir.read_text("model.json")) | {"folder": model_dir.url}
        )

    def shard_url(self, shard: int) -> str:
        """Return the URL of a shard's file."""
        return f"{self.folder}/shard-{shard:06}.arrow"

    @property
    def lexicon_url(self) -> str:
        """The URL of the lexicon file."""
        return f"{self.folder}/lexicon.arrow"

    @property
    def lexicon(self) -> Lexicon:
        """The lexicon of frequent words, memory-mapped and cached per process."""
        return open_lexicon(self.lexicon_url)

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-one smoothing."""
        return (counts + 1) / (self.tokens + self.distinct + 1)


def _partition_word_counts(docs: pa.RecordBatch, buckets: int) -> Columns:
    keys, counts = np.unique(token_keys(docs["text"])[1], return_counts=True)
    return pack_records(keys % buckets, [keys, counts])


def _aggregate_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if sums := sum_by_key((chunk for _, chunk in unpack_records(batches, 2)), keys=1):
        yield dict(zip(["key", "count"], sums))


def _build_vocabulary(texts: DataFrame, ranked_words: int) -> tuple[int, int, pa.Table]:
    """Return the token count, vocabulary size and (key, count) of at most ``ranked_words`` frequent words.

    The frequency cutoff comes from a histogram of at most 700 bins, which avoids sorting the vocabulary.
    """
    buckets = max(texts.rdd.getNumPartitions(), 1)
    partitioned = map_texts(
        texts, partial(_partition_word_counts, buckets=buckets), PACKED_RECORDS_SCHEMA
    ).repartitionById(buckets, "bucket")
    word_counts = materialize(
        map_partitions(partitioned, _aggregate_word_counts, "key long, count long")
    )
    histogram = word_counts.groupBy(F.floor(F.log("count") * 16)).agg(
        F.max("count"), F.count("*"), F.sum("count")
    )
    num_tokens = vocab_size = cutoff = 0
    for _, max_count, bin_words, bin_tokens in sorted(
        histogram.collect(), reverse=True
    ):
        num_tokens = num_tokens + bin_tokens
        vocab_size = vocab_size + bin_words
        if vocab_size > ranked_words:
            cutoff = max(cutoff, max_count)
    return num_tokens, vocab_size, word_counts.filter(F.col("count") > cutoff).toArrow()


def _partition_cross_shard_counts(
    docs: pa.RecordBatch, model: LanguageModel, buckets: int
) -> Columns:
    """Emit (word, pivot, shard, count) for each unranked unigram and split-pivot bigram that a shard needs."""
    lexicon = model.lexicon
    offsets, ngrams = lexicon.grams(docs["text"], model.order)
    ngrams, _ = lexicon.with_pairs(ngrams)
    rare_idx = np.flatnonzero(~lexicon.is_ranked(ngrams[-1]))
    split_idx = np.flatnonzero(lexicon.is_split(ngrams[0]))
    indices = np.append(rare_idx, split_idx)
    pivots = np.append(np.full(len(rare_idx), NO_WORD), ngrams[0, split_idx])
    is_token = (indices < offsets[-1]).astype(np.int64)
    ngrams = ngrams.take(indices, axis=1)
    records = partial_sum_by_key(
        [ngrams[-1], pivots, lexicon.shard_of(ngrams), is_token], keys=3
    )
    return pack_records(
        (records[0] + records[1] * _BUCKET_HASH_MODULUS) % buckets, records
    )


def _aggregate_cross_shard_counts(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[Columns]:
    """Sum counts across shards and emit the totals as n-gram records to each shard that needs them."""
    if records := sum_by_key(
        (chunk for _, chunk in unpack_records(batches, 4)), keys=3
    ):
        words, pivots, shards, counts = records
        _, pair_ids = np.unique(
            np.unique(words, return_inverse=True)[1] << 32 | pivots, return_inverse=True
        )
        totals = np.bincount(pair_ids, counts).astype(np.int64)[pair_ids]
        yield pack_records(
            shards,
            [pivots, *[np.full(len(words), NO_WORD)] * (order - 2), words, totals],
        )


def _compute_split_word_backoffs(totals: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return the backoff weight of each split word, indexed by id. There are fewer split words than ranked words."""

    def compute_partial_backoffs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for shard, records in unpack_records(batches, model.order + 1):
            bigrams = records[
                :,
                (records[0] != NO_WORD)
                & (model.lexicon.shard_of(records[:-1]) == shard),
            ]
            pivots, discounted_mass = sum_by_key(
                [[bigrams[0], np.minimum(bigrams[-1], float(model.discount))]], keys=1
            )
            yield {
                "pivot": pivots,
                "share": discounted_mass / model.lexicon.counts[pivots],
            }

    by_shard = totals.sortWithinPartitions("bucket")
    backoffs = (
        map_partitions(by_shard, compute_partial_backoffs, "pivot long, share double")
        .groupBy("pivot")
        .sum("share")
    )
    return np.bincount(*(column.to_numpy() for column in backoffs.toArrow().columns))


def _partition_ngrams(docs: pa.RecordBatch, model: LanguageModel) -> Columns:
    """Count a batch's n-grams and partition them by shard, skipping bigrams covered by the cross-shard totals."""
    lexicon = model.lexicon
    _, ngrams = lexicon.grams(docs["text"], model.order)
    ngrams = ngrams.compress(
        ~(lexicon.is_split(ngrams[0]) & lexicon.is_at_home(ngrams)), axis=1
    )
    records = np.stack(
        partial_sum_by_key(
            [*ngrams, np.ones(ngrams.shape[1], np.int64)], keys=model.order
        )
    )
    return pack_records(lexicon.shard_of(records[:-1]), records)


def _write_shards(
    batches: Iterator[pa.RecordBatch], model: LanguageModel, backoffs: np.ndarray
) -> Iterator[Columns]:
    for shard, chunks in groupby(
        unpack_records(batches, model.order + 1), itemgetter(0)
    ):
        records = merge_record_batches((chunk for _, chunk in chunks), keys=model.order)
        shard_backoffs = {
            word: backoffs[word] for word in model.lexicon.split_over(shard)
        }
        trie = smooth_shard(
            records[:-1],
            records[-1],
            model.lexicon,
            shard_backoffs,
            model.word_probability,
            model.discount,
        )
        trie.write(model.shard_url(shard))
        yield {"shard": [shard]}


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = 3,
    discount: float = DISCOUNT,
    shard_tokens: int = SHARD_TOKENS,
    ranked_words: int = RANKED_WORDS,
) -> LanguageModel:
    """Count all n-grams in ``docs`` up to ``order`` and write the model to a new ``folder`` on shared storage.

    No n-grams are pruned. With a discount of 1 or more, those with a count at or below it keep no
    probability mass of their own. ``shard_tokens`` and ``ranked_words`` affect the layout, never the scores.

    Null text is treated as empty and has only the end token. Long texts are not truncated, duplicate rows
    are all counted, and no other column is read. A model trained on empty input gives every text probability 1.
    """
    if order < 2 or discount <= 0:
        raise ValueError("a model needs an order of at least 2 and a positive discount")
    spark = docs.sparkSession
    texts = keyed_texts(docs).select("text")
    model_dir = Folder(spark, folder or new_scratch_path(spark, "language-model"))
    model_dir.create_text(
        "settings.json", json.dumps({"order": order, "discount": discount})
    )

    num_tokens, vocab_size, frequent_words = _build_vocabulary(texts, ranked_words)
    model = LanguageModel(
        model_dir.url,
        order,
        discount,
        num_tokens // shard_tokens + 1,
        num_tokens,
        vocab_size,
    )
    keys, counts = (column.to_numpy() for column in frequent_words.columns)
    Lexicon.of(keys, counts, model.shards, math.ceil(shard_tokens / 2)).write(
        model.lexicon_url
    )

    buckets = math.ceil(model.shards / _SHARDS_PER_AGGREGATION_BUCKET)
    partial_counts = map_texts(
        texts,
        partial(_partition_cross_shard_counts, model=model, buckets=buckets),
        PACKED_RECORDS_SCHEMA,
    )
    by_word = partial_counts.repartitionById(buckets, "bucket")
    totals = materialize(
        map_partitions(
            by_word,
            partial(_aggregate_cross_shard_counts, order=order),
            PACKED_RECORDS_SCHEMA,
        )
    )

    shard_placeholders = spark.range(model.shards).selectExpr(
        "int(id) as bucket", "X'' as sizes", "X'' as parcel"
    )
    shard_records = (
        map_texts(texts, partial(_partition_ngrams, model=model), PACKED_RECORDS_SCHEMA)
        .union(totals)
        .union(shard_placeholders)
    )
    write_partition = partial(
        _write_shards, model=model, backoffs=_compute_split_word_backoffs(totals, model)
    )
    materialize(
        map_partitions(
            shard_records.repartitionById(model.shards, "bucket"),
            write_partition,
            "shard int",
        )
    )
    model_dir.create_text("model.json", json.dumps(asdict(model)))
    return model


def _partition_requests(docs: pa.RecordBatch, model: LanguageModel) -> Columns:
    docs = docs.sort_by("key")
    offsets, ngrams = model.lexicon.grams(docs["text"], model.order)
    ngrams, token_idx = model.lexicon.with_pairs(ngrams)
    return pack_records(
        model.lexicon.shard_of(ngrams),
        [docs["key"].to_numpy()[parent_indices(offsets)[token_idx]], *ngrams],
    )


def _score_requests(shard: int, requests: np.ndarray, model: LanguageModel) -> Records:
    """Return document keys with partial _SUM_COLUMNS values. Each token is counted once, where it is the pivot."""
    doc_keys, ngrams = requests[0], requests[1:]
    counts, scores = open_shard(model.shard_url(shard)).score(ngrams[:-1], ngrams[-1])
    token_mask = model.lexicon.is_at_home(ngrams).astype(np.int64)
    is_start = ngrams[0] == model.lexicon.ids(np.array([END_TOKEN_KEY]))
    unigram_scores = np.log10(model.word_probability(counts))
    steps = token_mask * scores[0] + sum(scores[1:])
    return sum_consecutive_by_key(
        [
            doc_keys,
            token_mask * is_start,
            token_mask,
            token_mask * (counts > 0),
            steps,
            token_mask * unigram_scores,
        ],
        keys=1,
    )


def _partition_scores(
    batches: Iterator[pa.RecordBatch], model: LanguageModel, buckets: int
) -> Iterator[Columns]:
    if sums := sum_by_key(
        (
            _score_requests(*shard_requests, model)
            for shard_requests in unpack_records(batches, model.order + 1)
        ),
        keys=1,
    ):
        yield pack_records(
            sums[0] % _BUCKET_HASH_MODULUS % buckets,
            [field.view(np.int64) for field in sums],
        )


def _aggregate_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    chunks = (
        [*chunk[:-1], chunk[-1].view(np.float64)]
        for _, chunk in unpack_records(batches, 1 + len(_SUM_COLUMNS))
    )
    if sums := sum_by_key(chunks, keys=1):
        yield dict(zip(["key", *_SUM_COLUMNS], sums))


def _sums(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return a materialized DataFrame of the _SUM_COLUMNS totals for each ``key``."""
    buckets = shuffle_partitions(texts.sparkSession)
    requests = map_texts(
        texts, partial(_partition_requests, model=model), PACKED_RECORDS_SCHEMA
    )
    # Any task can open any shard, so Spark is free to split a skewed shard's requests across tasks.
    rebalanced = requests.hint("rebalance", "bucket").sortWithinPartitions("bucket")
    partial_scores = map_partitions(
        rebalanced,
        partial(_partition_scores, model=model, buckets=buckets),
        PACKED_RECORDS_SCHEMA,
    )
    schema = ", ".join(
        f"{name} {'double' if name == 'word_score' else 'long'}"
        for name in ["key", *_SUM_COLUMNS]
    )
    return materialize(
        map_partitions(partial_scores.repartition("bucket"), _aggregate_scores, schema)
    )


def score_documents(docs: DataFrame, model: LanguageModel, waves: int = 2) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``word_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the text's log10 probability, and ``word_score`` is the same using unigrams only.
    Scoring runs in ``waves`` passes. Each pass scans the table and releases its shuffle files before
    the next, so more passes need less disk without changing the results.

    Null text is treated as empty and has only the end token. Duplicate rows get the same result, ids
    may be null, and empty input gives empty output. Memory per text is linear in its length.
    """
    texts = keyed_texts(docs)
    # Ids pack much smaller than hashes, so use them as the row key when they are unique and non-null.
    has_unique_ids = (
        texts.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty()
    )
    texts = texts.withColumn("key", F.col("doc_id" if has_unique_ids else "row_key"))
    wave_id = F.pmod(F.xxhash64("key"), F.lit(waves))
    sums = [
        _sums(texts.filter(wave_id == i).select("key", "text"), model)
        for i in range(waves)
    ]
    return texts.join(reduce(DataFrame.union, sums), "key").selectExpr(
        "doc_id",
        "n_tokens div copies as n_tokens",
        "n_known div copies as n_known",
        "word_score / copies as word_score",
        f"(word_score + steps * {QUANTIZATION_STEP}d) / copies as score",
        f"pow(10, -(word_score + steps * {QUANTIZATION_STEP}d) / n_tokens) as perplexity",
    )
