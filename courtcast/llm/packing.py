"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

The algorithm is online, so each task tokenizes and packs its partition as a stream, without a
shuffle. Documents are sorted by id within each partition so that task retries are deterministic.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtcast.functions import to_aliased_columns
from courtcast.llm.text import iter_text_slices, configure_arrow_batch_size
from courtcast.llm.tokens import Encoder

ID_BYTES = 4

_SEQUENCES_PER_BATCH = 500
_PIECES_SCHEMA = """doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT,
    sequence_id BIGINT, offset BIGINT"""


@dataclass(frozen=True)
class PackingConfig:
    """Packing options. Sequences hold up to ``capacity`` tokens; each document ends in ``end_id``.

    When a task exhausts its input or has ``max_open`` partially filled sequences, it splits the
    least full ones to fill the others, until the padding fraction is at most ``max_padding`` or
    the total padding is less than one sequence.
    """

    capacity: int = 2048
    end_id: int = 1
    max_padding: float = 0.005
    max_open: int = 4096


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    def part(self, start: int, length: int) -> "Piece":
        ids = self.ids[start * ID_BYTES : (start + length) * ID_BYTES]
        return Piece(
            self.doc_id, self.start + start, len(ids) // ID_BYTES, ids, self.doc_tokens
        )


def pack_documents(
    docs: DataFrame, tokenizer_path: str | Path, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents into one row per ``Piece``, with ``sequence_id`` and ``offset``.

    ``ids`` holds token ids as little-endian uint32 values. A document longer than one sequence
    fills whole sequences first, then its remainder is packed. Null or empty text yields only the
    end token. Every row is packed regardless of its id, including duplicates.
    """
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    schema = StructType.fromDDL(_PIECES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(filter(len, batches), None)) is None:
            return
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        documents = _tokenize_documents(
            chain([first_batch], batches), tokenizer_bc.value["encoder"], config.end_id
        )
        sequences = enumerate(
            pack_online(documents, config), first_batch["task"][0].as_py() << 32
        )
        for sequence_batch in batched(sequences, _SEQUENCES_PER_BATCH):
            rows = [
                (*piece, sequence_id, offset)
                for sequence_id, pieces in sequence_batch
                for piece, offset in zip(
                    pieces, accumulate((p.length for p in pieces), initial=0)
                )
            ]
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    normalized_docs = docs.select(
        *to_aliased_columns(
            doc_id="bigint(doc_id)", text="make_valid_utf8(coalesce(text, ''))"
        )
    )
    sorted_docs = normalized_docs.sortWithinPartitions("doc_id", "text")
    return sorted_docs.select(
        "*", *to_aliased_columns(task="spark_partition_id()")
    ).mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its token ``ids``, ``length`` and piece ``offsets``.

    Token ids are padded to the sequence capacity unless the length is a power of two.
    """
    pad_literal = f"X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}'"
    padded_size_sql = (
        f"if(bit_count(length) = 1, length, {config.capacity}) * {ID_BYTES}"
    )
    concat_ids_sql = "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            *to_aliased_columns(
                length="sum(length)",
                pieces="sort_array(collect_list(struct(offset, ids)))",
            )
        )
        .select(
            "sequence_id",
            "length",
            *to_aliased_columns(
                offsets="pieces.offset",
                ids=f"rpad({concat_ids_sql}, int({padded_size_sql}), {pad_literal})",
            ),
        )
    )


def pack_online(
    documents: Iterable[Piece], config: PackingConfig
) -> Iterator[list[Piece]]:
    """Pack documents in arrival order, yielding each sequence as soon as it is complete."""
    levels = FillLevels(config)
    for document in documents:
        for start in range(0, document.length, config.capacity):
            yield from levels.place(document.part(start, config.capacity))
    yield from levels.close()


class FillLevels:
    """Open sequences indexed by fill level in tokens. ``counts`` holds the number at each level."""

    def __init__(self, config: PackingConfig):
        self._packing = config
        self._reset()

    def best_level(self, size: int) -> int:
        """Return the level where adding ``size`` tokens minimizes the sum of squared counts.

        Level 0 opens a new sequence. The sum excludes it and the full level; ties go to the highest.
        """
        source_counts = self.counts[:-size]
        target_counts = self.counts[size:]
        cost_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * target_counts[:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Add a piece at the best fill level and return any completed sequences."""
        level = self.best_level(piece.length)
        sequence = [*(self._sequences[level].pop() if level else []), piece]
        self.counts[level] -= level > 0
        self._placed += piece.length
        if (level := level + piece.length) == self._packing.capacity:
            return [sequence]
        self._sequences[level].append(sequence)
        self.counts[level] += 1
        return self.close() if self.counts.sum() >= self._packing.max_open else []

    def close(self) -> list[list[Piece]]:
        """Flush all open sequences, redistributing the least full as needed to limit padding."""
        capacity = self._packing.capacity
        sequences = [
            s for level in sorted(self._sequences) for s in self._sequences[level]
        ]
        gaps = [
            capacity - sum(piece.length for piece in sequence) for sequence in sequences
        ]
        excess_padding = max(0, sum(gaps) - self._packing.max_padding * self._placed)
        n_to_split = min(math.ceil(excess_padding / capacity), sum(gaps) // capacity)
        pending_pieces = list(chain.from_iterable(sequences[:n_to_split]))
        for sequence, gap in zip(sequences[n_to_split:], gaps[n_to_split:]):
            while gap and pending_pieces:
                piece = pending_pieces.pop()
                sequence.append(piece.part(0, gap))
                if piece.length > gap:
                    pending_pieces.append(piece.part(gap, piece.length - gap))
                gap -= sequence[-1].length
        self._reset()
        return sequences[n_to_split:]

    def _reset(self) -> None:
        self.counts = np.zeros(self._packing.capacity + 1, np.int64)
        self._sequences: dict[int, list[list[Piece]]] = defaultdict(list)
        self._placed = 0


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            encoded = encoder.encode(batch["text"][rows])
            for doc_id, ids in zip(batch["doc_id"][rows].to_pylist(), encoded):
                yield Piece(
                    doc_id, 0, len(ids) + 1, ids.tobytes() + end_bytes, len(ids) + 1
                )
