"""Tokenize documents and pack them into training sequences, splitting only those that exceed the sequence length."""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waymark.llm.bin_completion import BinCompletion
from waymark.llm.encoders import ID_BYTES, load_encoder, pack_ids
from waymark.llm.rows import wrap_rows, unwrap_rows
from waymark.llm.sharing import broadcast_with_code, configure_arrow_batch_size
from waymark.plans.layout import repartition_by_keys
from waymark.plans.workspace import materialize_with_count

# Pieces are packed in random groups of about this size, at the cost of an underfilled last sequence per group.
PIECES_PER_GROUP = 1 << 15

_DOCUMENTS_PER_BATCH = 1024


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``max_tokens``.

    Returns ``(<id_col>, piece, start, length, ids)``, where ``piece`` is a zero-based index, ``start`` is the piece's
    token offset in the document, and ``ids`` holds little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` format. Null or empty text produces only ``end_id``.
    Rows are processed independently, including duplicates, and without a shuffle.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    configure_arrow_batch_size(docs.sparkSession)
    encoder = broadcast_with_code(docs.sparkSession, load_encoder(tokenizer_file))
    eos_bytes = pack_ids([end_id])

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded_docs = [
            encoder.value(text or b"") + eos_bytes for text in batch["text"].to_pylist()
        ]
        stride = max_tokens * ID_BYTES
        starts = [
            (row, offset)
            for row, ids in enumerate(encoded_docs)
            for offset in range(0, len(ids), stride)
        ]
        return pa.record_batch(
            {
                "id": batch["id"].take([row for row, _ in starts]),
                "piece": pa.array(
                    [offset // stride for _, offset in starts], pa.int32()
                ),
                "ids": pa.array(
                    [
                        encoded_docs[row][offset : offset + stride]
                        for row, offset in starts
                    ],
                    pa.binary(),
                ),
            }
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                yield chunk_batch(batch.slice(start, _DOCUMENTS_PER_BATCH))

    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")
    )
    return texts.mapInArrow(
        chunk_partition,
        StructType([texts.schema["id"]]).add("piece", "integer").add("ids", "binary"),
    ).select(
        F.col("id").alias(id_col),
        "piece",
        (F.col("piece").cast("long") * max_tokens).alias("start"),
        F.floor(F.octet_length("ids") / ID_BYTES).alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = 2048,
    group_pieces: int = PIECES_PER_GROUP,
    budget_per_piece: int = 16,
) -> DataFrame:
    """Bin-pack rows by ``length`` into as few sequences as the search finds, adding ``sequence_id`` and ``offset``.

    A sequence holds at most ``max_tokens``, contiguous from offset 0. Rows are hash-partitioned into groups, which
    spreads sources and runs of copies evenly. Each group is packed by :class:`BinCompletion`, with the search limited
    by ``budget_per_piece``. Every row is assigned regardless of the budget, and the result does not depend on input
    partitioning. Duplicate rows are assigned separately. Rows whose length is null or outside 1 to ``max_tokens``
    get nulls.
    """
    length = F.col("length").cast("long")
    rows = wrap_rows(
        pieces,
        length=F.when(length.between(1, max_tokens), length).otherwise(0),
        hash=F.xxhash64("*"),
    )
    rows, n_rows = materialize_with_count(rows)
    n_groups = max(1, ceil(n_rows / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.take(np.argsort(group["hash"].to_numpy(), kind="stable"))
        lengths = group["length"].to_numpy()
        rows_by_size = defaultdict(list)
        for row, size in enumerate(lengths.tolist()):
            rows_by_size[size].append(row)
        bin_ids, offsets = np.zeros((2, len(group)), np.int64)
        search_budget = budget_per_piece * max(len(group), group_pieces // 8)
        for bin_id, sizes in enumerate(
            BinCompletion(lengths[lengths > 0], max_tokens, search_budget).solve()
        ):
            offset = 0
            for size in sizes:
                row = rows_by_size[size].pop()
                bin_ids[row], offsets[row] = bin_id, offset
                offset += size
        return group.append_column("number", pa.array(bin_ids)).append_column(
            "offset", pa.array(offsets)
        )

    grouped = repartition_by_keys(
        rows.withColumn("group", F.pmod("hash", F.lit(n_groups))), "group"
    )
    schema = StructType([*grouped.schema]).add("number", "long").add("offset", "long")
    is_packed = F.col("length") > 0
    return unwrap_rows(
        grouped.groupBy("group").applyInArrow(pack_group, schema),
        sequence_id=F.when(is_packed, F.col("number") * n_groups + F.col("group")),
        offset=F.when(is_packed, F.col("offset")),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, lengths, ids)``: each sequence's tokens, with piece lengths for the attention mask."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            F.col("parts.length").alias("lengths"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
