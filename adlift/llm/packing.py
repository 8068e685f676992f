"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Lengths are small integers, so a histogram of at most ``capacity`` counts describes the
whole packing problem. It is solved once on that histogram, and each task then looks up
the place of its own pieces. Before best fit, the dominance reduction of Martello and
Toth fixes small sets that are at least as good as any alternative.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlift.llm.bytebpe import load_ranks
from adlift.llm.text import whole_text
from adlift.session import materialize

CAPACITY = 1024
END_ID = 2

#: Sequences that hold the same lengths: the lengths in order, and how many such sequences.
Pattern = tuple[tuple[int, ...], int]


def reduce_by_dominance(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Takes sets out of ``counts`` that some best packing contains, longest items first.

    An item stays alone if nothing fits beside it. It takes the item that fills the
    sequence exactly, or else the longest that fits if no other choice puts more in.
    """
    fixed: list[Pattern] = []
    for item in range(capacity, 0, -1):
        while counts[item]:
            room = capacity - item
            counts[item] -= 1  # one is placed, the others may be its partners
            others = [n for n in range(1, room + 1) if counts[n]]
            counts[item] += 1
            if not others:
                fixed.append(((item,), counts[item]))
                counts[item] = 0
                break
            partner = others[-1]
            three = [n for n in others[:3] for _ in range(min(3, counts[n] - (n == item)))][:3]
            if partner < room and len(three) > 1 and sum(three[:2]) <= room:
                # With three small items the alternatives are too many to compare.
                if len(three) > 2 and sum(three) <= room:
                    break
                known = set(others)
                pairs = (a + b for a in others for b in range(room - a, 0, -1) if b in known and (a != b or counts[a] > 1))
                if max(pairs, default=0) > partner:
                    break
            times = counts[item] // 2 if partner == item else min(counts[item], counts[partner])
            fixed.append(((item, partner), times))
            counts[item] -= times
            counts[partner] -= times
    return fixed


def best_fit(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Best fit with the longest items first, for all sequences alike at once."""
    by_room: dict[int, list[Pattern]] = {}
    for item in sorted((n for n in counts if counts[n]), reverse=True):
        left = counts[item]
        while left:
            room = min((r for r in by_room if r >= item), default=None)
            if room is None:
                # Sequences opened for this length take as many of it as they hold.
                full, rest = divmod(left, capacity // item)
                for held, times in ((capacity // item, full), (rest, 1)):
                    if held and times:
                        by_room.setdefault(capacity - held * item, []).append(((item,) * held, times))
                break
            held, times = by_room[room].pop()
            used = min(times, left)
            if times > used:
                by_room[room].append((held, times - used))
            if not by_room[room]:
                del by_room[room]
            by_room.setdefault(room - item, []).append(((*held, item), used))
            left -= used
    return [pattern for patterns in by_room.values() for pattern in patterns]


def packing_plan(counts: Counter[int], capacity: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the first ranks of its runs, and the first sequence and the offset of each run.

    Pieces of one length are interchangeable, so the piece of rank r goes to the last run that
    starts at r or before. The number of runs depends on ``capacity``, not on the documents.
    """
    left = Counter(counts)
    patterns = reduce_by_dominance(left, capacity) + best_fit(left, capacity)
    runs: dict[int, list[tuple[int, int, int]]] = {}
    ranks: Counter[int] = Counter()
    sequence = 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            runs.setdefault(length, []).append((ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return {length: tuple(np.array(column, dtype=np.int64) for column in zip(*rows)) for length, rows in runs.items()}


def tokenized_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, which ``end_id`` ends.

    Only the first piece of a longer document may be shorter than ``capacity``. ``task`` and
    ``rank`` number the pieces of one length within the task that made them.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, seen, task = load_ranks(vocabulary), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows: list[tuple] = []
            pieces: list[np.ndarray] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encoding.encode(text.as_py(), allowed_special="all"), end_id], dtype="<u4")
                first = len(ids) % capacity or capacity
                for number, start in enumerate([0, *range(first, len(ids), capacity)]):
                    piece = ids[start : first if number == 0 else start + capacity]
                    rows.append((doc_id, number, start, len(piece), zlib.crc32(piece), task, seen[len(piece)]))
                    seen[len(piece)] += 1
                    if with_ids:
                        pieces.append(piece)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)] if rows else []
            if with_ids and rows:
                ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces).astype(np.int32))))
            if columns:
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [field.split()[0] for field in schema.split(", ")] + ["ids"] * with_ids
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        cut, schema + ", ids array<int>" * with_ids
    )


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """All documents in as few sequences of at most ``capacity`` tokens as best fit finds.

    One row per piece: doc_id, piece, start (tokens of its document before it), length,
    ids_crc32 (of its ids as little-endian 32-bit integers), sequence_id and offset in that
    sequence, and ``ids`` if asked for. A null text is empty and gives one piece with the end
    id. Repeated rows and null doc_ids are documents of their own. Other columns are ignored.

    ``vocabulary`` is the path of a rank file that every executor can open.
    """
    pieces = materialize(tokenized_pieces(docs, vocabulary, capacity, end_id, with_ids))
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    # At most one row per length reaches the driver.
    counts = Counter(dict(by_task.groupBy("length").agg(F.sum("pieces")).collect()))
    plan = packing_plan(counts, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier.hint("merge"), ["length", "task"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    given = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequences, offsets = np.empty_like(ranks), np.empty_like(ranks)
            order = np.argsort(lengths, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
                if len(group):
                    first, sequence, offset = plan[int(lengths[group[0]])]
                    run = np.searchsorted(first, ranks[group], side="right") - 1
                    sequences[group] = sequence[run] + ranks[group] - first[run]
                    offsets[group] = offset[run]
            columns = [batch.column(name) for name in given] + [pa.array(sequences), pa.array(offsets)]
            if with_ids:
                columns.append(batch.column("ids"))
            yield pa.RecordBatch.from_arrays(columns, [*given, "sequence_id", "offset", *["ids"] * with_ids])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.select(*given, "rank", *["ids"] * with_ids).mapInArrow(place, schema + ", ids array<int>" * with_ids)
