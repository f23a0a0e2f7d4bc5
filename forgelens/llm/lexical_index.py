"""A persistent inverted index, so searches read only the query terms' postings and no text.

The index is a Parquet table with one row per term per document shard, so a high-frequency term is
spread across rows, files and tasks. It grows by appending segments, each sorted by term. Weights
are not stored, so scores stay exact even though existing segments are never rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, size
from pyspark.sql.types import StructType

from forgelens.llm.lexical_search import (
    DOCUMENTS,
    LENGTH,
    QueryBlock,
    Ranking,
    Shard,
    top_hits,
    build_postings,
    rank_in_blocks,
    filter_searchable,
    split_terms,
)
from forgelens.llm.tasks import iter_text_shards, rebatch_by_group
from forgelens.sources.files import FileSystem
from forgelens.sources.literals import create_empty_df
from forgelens.sources.scratch import stage, temporary_staging

# Each row is a posting list: shard-local document indices and their term frequencies.
_INDEX_SCHEMA = (
    "term binary, shard long, holders array<int>, counts array<int>, ids array<long>"
)
_SHARD_KEYS = ("segment", "shard")
# Sentinel that never occurs as a term. Its row holds the shard's doc IDs, with lengths in `counts`.
_ANY_TERM = pa.array([b""])
# Up to this many terms are also pushed down as a filter, so the scan can skip most of the index.
_MAX_FILTER_TERMS = 256


def _to_list_array(
    sizes: np.ndarray, values: np.ndarray, value_type: pa.DataType
) -> pa.Array:
    offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values, value_type))


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(np.int64)


def _build_index_rows(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, docs in enumerate(
        iter_text_shards(batches, shard_bytes), first_shard_id
    ):
        docs = docs.sort_by("doc_id")
        ids = docs["doc_id"].to_numpy()
        token_lists = split_terms(docs["text"])
        unique_tokens = pc.unique(token_lists.flatten())
        vocabulary = unique_tokens.filter(
            pc.greater(pc.binary_length(unique_tokens), 0)
        )
        lengths, term_ids, doc_indices, frequencies = build_postings(
            token_lists, vocabulary
        )
        sizes = np.bincount(term_ids)
        nonempty_docs = np.flatnonzero(lengths)
        doc_indices = np.append(nonempty_docs, doc_indices)
        counts = np.append(lengths, frequencies)
        yield pa.record_batch(
            {
                "term": pa.concat_arrays([_ANY_TERM, vocabulary.cast(pa.binary())]),
                "shard": np.full(len(sizes) + 1, shard_id),
                "holders": _to_list_array(
                    np.append(len(nonempty_docs), sizes), doc_indices, pa.int32()
                ),
                "counts": _to_list_array(
                    np.append(len(docs), sizes), counts, pa.int32()
                ),
                "ids": _to_list_array(np.append(len(docs), sizes * 0), ids, pa.int64()),
            }
        )


@temporary_staging()
def write_index(
    docs: DataFrame, path: str, shard_bytes: int = Ranking.shard_bytes, segment: int = 0
) -> None:
    """Index the full text of ``docs`` as a new ``segment``, whose number must not already exist.

    The segment is committed atomically, so an interrupted job can be retried. Documents and terms
    are handled as in ``lexical_search.search``: duplicate rows all count, and rows with a null ID
    or text are ignored, as are extra columns. Empty input writes a segment that matches nothing.
    """
    fs = FileSystem(docs.sparkSession, path)
    segment_path = f"{path}/segment={segment}"
    if fs.exists(segment_path):
        raise FileExistsError(segment_path)
    index_rows = filter_searchable(docs).mapInArrow(
        partial(_build_index_rows, shard_bytes), _INDEX_SCHEMA
    )
    # Staging keeps the document-to-shard assignment stable across task retries.
    sorted_rows = stage(index_rows, codec="zstd").frame.orderBy("term", "shard")
    pending_path = f"{path}/_pending/{uuid.uuid4().hex}"
    sorted_rows.write.parquet(pending_path, compression="zstd")
    fs.rename(pending_path, segment_path)


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for table, bounds in rebatch_by_group(batches, *_SHARD_KEYS):
        for start, stop in pairwise(bounds.tolist()):
            metadata = table[start : start + 1]
            postings = table[start + 1 : stop]
            sizes = pc.list_value_length(postings["holders"]).to_numpy()
            yield Shard(
                ids=_flatten_lists(metadata["ids"]).tolist(),
                lengths=_flatten_lists(metadata["counts"]),
                terms=np.repeat(postings["number"].to_numpy(), sizes),
                holders=_flatten_lists(postings["holders"]),
                frequencies=_flatten_lists(postings["counts"]),
            )


def _search_block(
    index: DataFrame, ranking: Ranking, block: QueryBlock, hits_schema: StructType
) -> DataFrame:
    terms = pa.concat_arrays([_ANY_TERM, block.vocabulary.cast(pa.binary())])
    if len(terms) <= _MAX_FILTER_TERMS:
        index = index.filter(col("term").isin(terms.to_pylist()))
    term_ids = np.append(DOCUMENTS, np.arange(len(block.vocabulary)))
    query_terms = index.sparkSession.createDataFrame(
        pa.table({"term": terms, "number": term_ids})
    )
    postings = index.join(broadcast(query_terms), "term").drop("term")

    shard_length = expr(
        f"if(number = {DOCUMENTS}, aggregate(counts, 0L, (a, b) -> a + b), 0)"
    )
    stats = (
        postings.groupBy("number")
        .agg(F.sum(size("holders")), F.sum(shard_length))
        .collect()
    )
    counts = {term_id: doc_freq for term_id, doc_freq, _ in stats} | {
        LENGTH: sum(r[2] for r in stats)
    }
    if not counts[LENGTH]:
        return create_empty_df(index.sparkSession, hits_schema)
    by_shard = postings.repartition(*_SHARD_KEYS).sortWithinPartitions(
        *_SHARD_KEYS, "number"
    )
    return by_shard.mapInArrow(
        lambda batches: top_hits(block, counts, ranking, _read_shards(batches)),
        hits_schema,
    )


def search_index(
    path: str, queries: DataFrame, ranking: Ranking = Ranking()
) -> DataFrame:
    """Search the index, with the same results and edge cases as ``lexical_search.search``.

    Only the query terms' postings are shuffled, and each task holds one shard's postings at a time.
    ``block_bytes`` limits the size of the broadcast terms. One index supports any ranking settings.
    """
    if not FileSystem(queries.sparkSession, path).names(path, "segment="):
        raise FileNotFoundError(f"{path} holds no segment of an index")
    index = queries.sparkSession.read.schema(f"{_INDEX_SCHEMA}, segment long").parquet(
        path
    )
    return rank_in_blocks(queries, ranking, partial(_search_block, index, ranking))
