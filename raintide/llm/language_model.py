"""Score a corpus with an n-gram model trained on that corpus, without pruning or broadcasting.

The model grows with the corpus, so it is never loaded into a single task:

1. Tokenise the texts into blocks of bounded size.
2. Count the n-grams in each block and shuffle the counts to shards, partitioned by n-gram hash.
3. Aggregate the counts in each shard and send each block the global counts of its n-grams.
4. For each block, build the part of the automaton reachable from its texts and score them with it.

N-grams are pre-aggregated within each block, so frequent words and duplicate texts do not skew the
shards. Keys and counts are shuffled as compressed arrays of about five bytes per n-gram.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from raintide.llm.arrays import (
    sizes_to_offsets,
    factorise,
    run_start_mask,
    fast_argsort,
)
from raintide.llm.automaton import (
    END_TOKEN,
    ROOT_STATE,
    BackoffAutomaton,
    NgramTrie,
    Smoothing,
)
from raintide.llm.tasks import split_batches
from raintide.llm.words import SPLIT_ON_WHITESPACE, as_bytes, hash_words, split_words
from raintide.storage import materialize, scratch_tables

BLOCK_BYTES = 8 * 2**20
KEYS_PER_SHARD = 2**20

# Unigrams are keyed by 64-bit hashes. Longer n-grams use at least 48 bits, and more as the
# corpus grows, to keep the hash collision rate below one in a million.
_MIN_KEY_BITS = 48
_SPARE_KEY_BITS = 20

_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "trained_on": pa.list_(pa.bool_()),
        "tokens": pa.binary(),
        "word_hashes": pa.binary(),
        "n_tokens": pa.int64(),
        "train_tokens": pa.int64(),
    }
)
_ROUTING_FIELDS = {"block": pa.int64(), "length": pa.int32(), "shard": pa.int64()}
_REQUEST_SCHEMA = pa.schema(
    _ROUTING_FIELDS | {"key_steps": pa.binary(), "counts": pa.binary()}
)
_RESPONSE_SCHEMA = pa.schema(_ROUTING_FIELDS | {"totals": pa.binary()})
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "trained_on": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
        "vocabulary_share": pa.float64(),
        "score": pa.float64(),
    }
)


def score_corpus(
    documents: DataFrame,
    is_training: Column,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the documents where ``is_training`` is true, then score every document.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token,
    so a null or empty text has one token. Duplicate rows are kept in both training and output, and
    empty input returns no rows. If the training set is empty, every score is 0.

    Returns a DataFrame with only these columns:
        doc_id, trained_on: The document ID and whether the document is in the training set.
        n_tokens, n_known: Its token count and the number of those tokens seen in training.
        train_tokens: The total number of training tokens, N.
        base_score: Its log10 probability under the unigram model (c + 0.5) / (N + 0.5 (V + 1)),
            where c is a token's training count and V is the training vocabulary size.
        score: Its log10 probability under the backoff automaton.
    """
    if smoothing.order < 1:
        raise ValueError("the order must be at least 1")
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        F.coalesce(is_training, F.lit(False)).alias("trained_on"),
        F.col("text").cast("string"),
    )

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_tokenise_block, _coalesce_batches(batches, block_bytes))

    with scratch_tables(documents.sparkSession) as save:
        blocks = save(texts.mapInArrow(tokenise, from_arrow_schema(_BLOCK_SCHEMA)))
        token_totals = blocks.agg(F.sum("n_tokens"), F.sum("train_tokens")).first()
        corpus = _CorpusMetadata(smoothing, *(total or 0 for total in token_totals))
        responses = (
            blocks.mapInArrow(corpus.requests, from_arrow_schema(_REQUEST_SCHEMA))
            .groupBy("length", "shard")
            .applyInArrow(_aggregate_shard_counts, from_arrow_schema(_RESPONSE_SCHEMA))
        )
        by_block = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        scores = materialize(
            by_block.applyInArrow(
                lambda a, b: corpus.score(a, b), from_arrow_schema(_SCORE_SCHEMA)
            )
        )

    vocabulary_size = round(scores.agg(F.sum("vocabulary_share")).first()[0] or 0)
    log_total = math.log10(corpus.train_tokens + 0.5 * (vocabulary_size + 1))
    return scores.select(
        "doc_id",
        "trained_on",
        "n_tokens",
        "n_known",
        F.lit(corpus.train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
        "score",
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time. The first byte stores the number of planes."""
    width = max(math.ceil(int(values.max()).bit_length() / 8), 1)
    writer = zstandard.ZstdCompressor(level=1).compressobj(size=width * len(values))
    planes = (
        values.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, :width]
        .T.copy()
    )
    blocks = [
        writer.compress(p) + writer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for p in planes
    ]
    return b"".join([bytes([width]), *blocks, writer.flush()])


def _decompress_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in split_batches(batches, "text"):
        buffered.append(batch)
        if sum(batch.nbytes for batch in buffered) >= target_bytes:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _tokenise_block(texts: pa.Table) -> pa.RecordBatch:
    """Tokenise texts into one block, keyed by its first row ID.

    Token IDs start at 1 and are assigned in descending order of word frequency.
    """
    words = split_words(as_bytes(texts["text"]), SPLIT_ON_WHITESPACE)
    frequency_order = np.argsort(-np.bincount(words.ids), kind="stable")
    token_ids = np.empty(len(frequency_order), np.int32)
    token_ids[frequency_order] = np.arange(1, len(token_ids) + 1)
    tokens = np.insert(token_ids[words.ids], words.bounds[1:], END_TOKEN)
    block = {
        "block": texts["row"][0].as_py(),
        "doc_ids": texts["doc_id"].to_pylist(),
        "trained_on": texts["trained_on"].to_pylist(),
        "tokens": _compress_ints(tokens),
        "word_hashes": _compress_ints(
            hash_words([b"", *words.vocabulary[frequency_order]])
        ),
        "n_tokens": len(tokens),
        "train_tokens": int((words.counts + 1)[texts["trained_on"].to_numpy()].sum()),
    }
    return pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum one shard's counts by key and return each request's totals in its original key order."""
    keys = [
        np.cumsum(_decompress_ints(deltas))
        for deltas in requests["key_steps"].to_pylist()
    ]
    counts = np.concatenate(list(map(_decompress_ints, requests["counts"].to_pylist())))
    _, key_ids = factorise(np.concatenate(keys))
    totals = np.bincount(key_ids, counts)[key_ids]
    responses = np.split(totals, sizes_to_offsets(list(map(len, keys)))[1:-1])
    return requests.select(list(_ROUTING_FIELDS)).append_column(
        "totals", pa.array(map(_compress_ints, responses))
    )


@dataclass(frozen=True)
class _CorpusMetadata:
    """Corpus-level settings and totals that tasks need to request counts and score documents."""

    smoothing: Smoothing
    n_tokens: int
    train_tokens: int

    def requests(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's sorted n-gram keys and local counts, partitioned by shard."""
        num_shards = max(math.ceil(self.n_tokens / KEYS_PER_SHARD), 2)
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            block_id, trie = block["block"][0].as_py(), self._read(block)[-1]
            for length, (keys, nodes) in enumerate(self._sorted_keys(block, trie), 1):
                shard_ids = keys // np.uint64(
                    -(-(2 ** self._key_bits(length)) // num_shards)
                )
                starts = np.flatnonzero(run_start_mask(shard_ids))
                shards = zip(
                    shard_ids[starts],
                    np.split(keys, starts[1:]),
                    np.split(nodes, starts[1:]),
                )
                requests = [
                    {
                        "block": block_id,
                        "length": length,
                        "shard": int(shard_id),
                        "key_steps": _compress_ints(
                            np.diff(keys, prepend=np.uint64(0))
                        ),
                        "counts": _compress_ints(trie.counts[nodes]),
                    }
                    for shard_id, keys, nodes in shards
                ]
                yield pa.RecordBatch.from_pylist(requests, _REQUEST_SCHEMA)

    def score(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Score one block's documents using the global counts in ``responses``."""
        tokens, doc_starts, train_mask, trie = self._read(block)
        responses = responses.sort_by([("length", "ascending"), ("shard", "ascending")])
        requested_nodes = np.concatenate(
            [nodes for _, nodes in self._sorted_keys(block, trie)]
        )
        totals = np.empty(len(trie.counts))
        totals[ROOT_STATE] = self.train_tokens
        totals[requested_nodes] = np.concatenate(
            list(map(_decompress_ints, responses["totals"].to_pylist()))
        )

        unigram_counts = totals[trie.levels[0]][tokens]
        per_token = {
            "n_tokens": np.ones(len(tokens), np.int64),
            "n_known": (unigram_counts > 0).astype(np.int64),
            "log_counts": np.log10(unigram_counts + 0.5),
            # Each of a word's c training occurrences adds 1 / c, so the corpus-wide sum is V.
            "vocabulary_share": train_mask / np.maximum(unigram_counts, 1),
            "score": BackoffAutomaton(trie, totals, self.smoothing).walk(tokens),
        }
        metrics = {
            name: np.add.reduceat(values, doc_starts)
            for name, values in per_token.items()
        }
        doc_columns = {
            "doc_id": block["doc_ids"][0].values,
            "trained_on": block["trained_on"][0].values,
        }
        return pa.table(doc_columns | metrics, _SCORE_SCHEMA)

    def _read(
        self, block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, NgramTrie]:
        """Decode a block into its tokens, document start offsets, training mask and n-gram trie."""
        tokens = _decompress_ints(block["tokens"][0].as_py()).astype(np.int32)
        offsets = np.append(0, np.flatnonzero(tokens == END_TOKEN) + 1)
        train_mask = np.repeat(block["trained_on"][0].as_py(), np.diff(offsets))
        return (
            tokens,
            offsets[:-1],
            train_mask,
            NgramTrie.of(tokens, train_mask, self.smoothing.order),
        )

    def _key_bits(self, length: int) -> int:
        required_bits = max(self.n_tokens.bit_length() + _SPARE_KEY_BITS, _MIN_KEY_BITS)
        return 64 if length == 1 else min(required_bits, 64)

    def _sorted_keys(self, block: pa.Table, trie: NgramTrie) -> Iterator[tuple]:
        """Yield the keys in ascending order and their trie nodes, for each n-gram length."""
        hashes = trie.hashes(_decompress_ints(block["word_hashes"][0].as_py()))
        for length, level in enumerate(trie.levels, 1):
            keys = hashes[level] >> np.uint64(64 - self._key_bits(length))
            order = fast_argsort(keys)
            yield keys[order], level.start + order
