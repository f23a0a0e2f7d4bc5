"""Exact BM25 search of a corpus for a set of queries.

Neither text nor postings are shuffled. The first pass computes corpus-wide statistics for the query
terms. In the second, each task indexes its own documents one shard at a time and emits only its
top-k hits per query, so high-frequency terms cause no skew. For repeated searches of the same
corpus, ``lexical_index`` persists the indexed shards.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, pairwise
from math import ceil, floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, pmod, xxhash64
from pyspark.sql.types import StructType

from forgelens.llm.postings import Postings, top_documents
from forgelens.llm.tasks import iter_text_shards, iter_utf8_values
from forgelens.operators.ranking import top_n_per_group
from forgelens.sources.literals import create_empty_df
from forgelens.sources.scratch import stage
from forgelens.tables import LONG, columns

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()

# Sentinel term IDs for the document count and the total token count.
DOCUMENTS, LENGTH = -1, -2


@dataclass(frozen=True)
class Ranking:
    """BM25 in integer arithmetic, so summation order cannot affect scores or ties.

    ``short_share`` is the largest fraction of a shard's documents for which a posting list counts
    as short. Like ``shard_bytes`` and ``block_bytes``, it affects performance but not results.
    """

    size: int = 10
    k1_tenths: int = 8
    b_percent: int = 75
    short_share: float = 0.125
    shard_bytes: int = 8 << 20
    block_bytes: int = 4 << 20

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return ``tf / (tf + k1 * norm)``, scaled by one million and rounded down."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms)

    def norms(
        self, lengths: np.ndarray, num_docs: int, total_length: int
    ) -> np.ndarray:
        """Return ``1 - b + b * length / mean length`` as a percentage.

        The intermediate product may exceed 64 bits.
        """
        relative = lengths.astype(object) * (self.b_percent * num_docs) // total_length
        return relative.astype(np.int64) + 100 - self.b_percent


def term_weight(doc_freq: int, num_docs: int) -> int:
    """Return the inverse document frequency, scaled by 1000 and rounded down."""
    return floor(1000 * log((2 * num_docs + 2) / (2 * doc_freq + 1)))


@dataclass(frozen=True)
class QueryBlock:
    """A batch of queries: their IDs, shared vocabulary and per-query term frequencies."""

    ids: pa.Array
    vocabulary: pa.Array
    repeats: list[dict[int, int]]

    @classmethod
    def of(cls, queries: pa.Table) -> QueryBlock:
        term_to_id: dict[bytes, int] = {}
        term_counts: dict[object, Counter] = {}
        for query_id, text in zip(
            queries["item_id"].to_pylist(), iter_utf8_values(queries["text"])
        ):
            term_ids = [
                term_to_id.setdefault(t, len(term_to_id))
                for t in text.translate(_NORMALIZATION_TABLE).split()
            ]
            term_counts.setdefault(query_id, Counter()).update(term_ids)
        ids = pa.array(list(term_counts), queries["item_id"].type)
        return cls(
            ids,
            pa.array(list(term_to_id), pa.large_binary()),
            list(term_counts.values()),
        )


class Shard(NamedTuple):
    """A shard's document IDs in ascending order, with their :func:`build_postings` output."""

    ids: list[int]
    lengths: np.ndarray
    terms: np.ndarray
    holders: np.ndarray
    frequencies: np.ndarray


def filter_searchable(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows where either is null."""
    return docs.select(col("doc_id").cast("long"), "text").dropna()


def split_terms(texts: pa.Array) -> pa.Array:
    """Normalize and tokenize each text. Adjacent separators produce an empty token."""
    normalized = pa.array(
        [text.translate(_NORMALIZATION_TABLE) for text in iter_utf8_values(texts)],
        pa.large_binary(),
    )
    return pc.split_pattern(normalized, b" ")


def build_postings(
    token_lists: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return document lengths and each posting's term ID, document index and term frequency.

    Postings are sorted by term ID, then document index.
    """
    tokens = token_lists.flatten()
    doc_indices = pc.list_parent_indices(token_lists).to_numpy()
    lengths = np.bincount(
        doc_indices[pc.binary_length(tokens).to_numpy() > 0], minlength=len(token_lists)
    )
    term_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
    pairs, counts = np.unique(
        (term_ids * len(token_lists) + doc_indices)[term_ids >= 0], return_counts=True
    )
    return lengths, *np.divmod(pairs, len(token_lists)), counts


def _count_terms(
    vocabulary: pa.Array, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary) + 2, np.int64)
    for shard in iter_text_shards(batches, shard_bytes):
        lengths, term_ids, _, _ = build_postings(split_terms(shard["text"]), vocabulary)
        counts += np.bincount(term_ids, minlength=len(counts))
        counts[[DOCUMENTS, LENGTH]] += np.count_nonzero(lengths), lengths.sum()
    term_ids = np.append(np.arange(len(vocabulary)), [LENGTH, DOCUMENTS])
    yield pa.record_batch({"term": term_ids[counts > 0], "count": counts[counts > 0]})


def top_hits(
    block: QueryBlock, counts: dict[int, int], ranking: Ranking, shards: Iterable[Shard]
) -> Iterator[pa.RecordBatch]:
    """Yield a task's top-k documents per query. Earlier shards set the pruning threshold."""
    num_docs = counts[DOCUMENTS]
    total_length = counts[LENGTH]
    weights = [
        term_weight(counts.get(term_id, 0), num_docs)
        for term_id in range(len(block.vocabulary))
    ]
    top_k_by_query: list[list[tuple[int, int]]] = [[] for _ in block.repeats]
    for ids, lengths, term_ids, doc_indices, frequencies in shards:
        impacts = ranking.impacts(
            frequencies, ranking.norms(lengths, num_docs, total_length)[doc_indices]
        )
        offsets = accumulate(
            np.bincount(term_ids, minlength=len(weights)).tolist(), initial=0
        )
        slices = [slice(*bounds) for bounds in pairwise(offsets)]
        short_limit = int(len(ids) * ranking.short_share)
        for top_k, term_counts in zip(top_k_by_query, block.repeats):
            postings = [
                Postings(
                    doc_indices[slices[term_id]],
                    impacts[slices[term_id]],
                    weights[term_id] * count,
                )
                for term_id, count in term_counts.items()
            ]
            # A later shard may contain lower IDs, so ties with the k-th score must still qualify.
            threshold = top_k[-1][0] - 1 if len(top_k) == ranking.size else 0
            shard_hits = top_documents(
                postings, len(ids), ranking.size, short_limit, threshold
            )
            top_k[:] = heapq.nlargest(
                ranking.size, top_k + [(s, -ids[idx]) for s, idx in shard_hits]
            )
    hits = [
        (query_idx, -neg_id, score)
        for query_idx, top_k in enumerate(top_k_by_query)
        for score, neg_id in top_k
    ]
    query_indices, doc_ids, scores = np.array(hits, np.int64).reshape(-1, 3).T
    yield pa.record_batch(
        {"item_id": block.ids.take(query_indices), "doc_id": doc_ids, "score": scores}
    )


def _search_texts(
    block: QueryBlock,
    counts: dict[int, int],
    ranking: Ranking,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_shard(docs: pa.Table) -> Shard:
        docs = docs.sort_by("doc_id")
        postings = build_postings(split_terms(docs["text"]), block.vocabulary)
        return Shard(docs["doc_id"].to_pylist(), *postings)

    shards = map(build_shard, iter_text_shards(batches, ranking.shard_bytes))
    return top_hits(block, counts, ranking, shards)


def _search_block(
    corpus: DataFrame, ranking: Ranking, block: QueryBlock, hits_schema: StructType
) -> DataFrame:
    count_fn = partial(_count_terms, block.vocabulary, ranking.shard_bytes)
    by_term = (
        corpus.select("text")
        .mapInArrow(count_fn, "term long, count long")
        .groupBy("term")
    )
    counts = dict(by_term.sum("count").collect())
    if not counts:
        return create_empty_df(corpus.sparkSession, hits_schema)
    return corpus.mapInArrow(
        partial(_search_texts, block, counts, ranking), hits_schema
    )


def search(
    docs: DataFrame, queries: DataFrame, ranking: Ranking = Ranking()
) -> DataFrame:
    """Return the top hits (``rank``, ``doc_id``, ``score``) per query (``item_id``, ``text``).

    The full text is tokenized into runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased; null text has no terms. Every occurrence of a query term counts. Only positive
    scores are returned, and ties are broken by ascending ``doc_id``.

    Every row with a ``doc_id`` is a document, including duplicates. Query rows are deduplicated,
    different texts with the same ID form one query, and null is a valid query ID. Other columns
    are ignored, and the result is empty if either input is empty. Queries are processed in blocks
    of about ``block_bytes``, which limits the query data held by the driver and each task.
    """
    return rank_in_blocks(
        queries, ranking, partial(_search_block, filter_searchable(docs), ranking)
    )


def rank_in_blocks(
    queries: DataFrame,
    ranking: Ranking,
    search_fn: Callable[[QueryBlock, StructType], DataFrame],
) -> DataFrame:
    """Run ``search_fn`` on each query block and merge the per-task hits into a top-k per query."""
    if ranking.size < 1:
        raise ValueError("size must be positive")
    hits_schema = columns(
        item_id=queries.schema["item_id"].dataType, doc_id=LONG, score=LONG
    )
    staged_queries = stage(
        queries.select("item_id", "text").dropna(subset="text").distinct()
    )
    num_blocks = max(1, ceil(staged_queries.size() / ranking.block_bytes))
    results = []
    for block_id in range(num_blocks):
        block_queries = staged_queries.frame.filter(
            pmod(xxhash64("item_id"), num_blocks) == block_id
        ).toArrow()
        hits = search_fn(QueryBlock.of(block_queries), hits_schema)
        top_k = top_n_per_group(
            hits, ["item_id"], [desc("score"), asc("doc_id")], ranking.size
        )
        # Staging a block's result releases its queries before the next block is collected.
        results.append(top_k if block_id == num_blocks - 1 else stage(top_k).frame)
    ranked = reduce(DataFrame.unionByName, results)
    return ranked.select("item_id", col("rank").cast("int"), "doc_id", "score")
