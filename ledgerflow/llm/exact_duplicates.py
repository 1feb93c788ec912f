"""Exact duplicates by a Grace hash join of the texts with themselves.

Records are partitioned by a hash of their text, and each partition is read into an
open-addressing table that compares complete contents.  When a table has used its memory, the
contents that it has no place for are spilled: they are written to the shared folder and
partitioned again by another hash, until every partition fits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shared import saved

#: Memory that the table of one task may use for distinct texts.
TABLE_BYTES = 128 << 20
#: What an entry takes besides its text: the objects for its content, hash, count and id, and its slots.
ENTRY_BYTES = 200

_GROUP = "sha256 string, keep_id long, rows long, text binary, level int"


class ContentTable:
    """Distinct contents with their row count and largest id, by open addressing.

    Collisions probe the next slot, and a slot matches only if the complete contents are equal.
    The slot array doubles at two thirds; contents are refused once ``room`` bytes are used,
    where an entry takes its content and ``ENTRY_BYTES``.
    """

    def __init__(self, room: int):
        self.room = room
        self.slots = np.full(1024, -1, np.int64)
        self.hashes: list[int] = []
        self.contents: list[bytes] = []
        self.rows: list[int] = []
        self.largest: list[int | None] = []

    def _place(self, code: int, content: bytes | None) -> int:
        mask = len(self.slots) - 1
        at = code & mask
        while (entry := self.slots[at]) >= 0:
            if content is not None and self.hashes[entry] == code and self.contents[entry] == content:
                break
            at = (at + 1) & mask
        return at

    def add(self, content: bytes, rows: int, doc_id: int | None) -> bool:
        """Count ``rows`` rows of a content; False if it is new and there is no room for it."""
        code = hash(content)
        at = self._place(code, content)
        entry = self.slots[at]
        if entry >= 0:
            self.rows[entry] += rows
            if doc_id is not None and (self.largest[entry] is None or doc_id > self.largest[entry]):
                self.largest[entry] = doc_id
            return True
        needed = len(content) + ENTRY_BYTES
        if self.room < needed and self.contents:
            self.room = 0
            return False
        self.room -= needed
        self.slots[at] = len(self.contents)
        self.hashes.append(code)
        self.contents.append(content)
        self.rows.append(rows)
        self.largest.append(doc_id)
        if 3 * len(self.contents) > 2 * len(self.slots):
            self.slots = np.full(2 * len(self.slots), -1, np.int64)
            for k, known in enumerate(self.hashes):
                self.slots[self._place(known, None)] = k
        return True


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)],
        schema=schema,
    )


_SCHEMA = pa.schema([
    ("sha256", pa.string()), ("keep_id", pa.int64()), ("rows", pa.int64()), ("text", pa.binary()), ("level", pa.int32())
])


def _emitted(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[3] or b"") + 100
        if size > 8 << 20:
            yield _batch(held, _SCHEMA)
            held, size = [], 0
    if held:
        yield _batch(held, _SCHEMA)


def _combined(docs: DataFrame, room: int) -> DataFrame:
    """Per task, each distinct text once: copies are counted before anything is shuffled."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            table = ContentTable(room)
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    content = (text.as_buffer().to_pybytes() if text.is_valid else b"").lower()
                    if not table.add(content, 1, doc_id):
                        yield from contents(table)
                        table = ContentTable(room)
                        table.add(content, 1, doc_id)
            yield from contents(table)

        def contents(table: ContentTable):
            for content, n, largest in zip(table.contents, table.rows, table.largest, strict=True):
                yield None, largest, n, content, 0

        yield from _emitted(rows())

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(combine, _GROUP)


def _grouped(parts: DataFrame, level: int, room: int) -> DataFrame:
    """Groups of equal contents; what found no room keeps its text and the next level."""

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            table = ContentTable(room)
            for batch in batches:
                columns = [batch.column(k).to_pylist() for k in (1, 2)]
                for largest, n, text in zip(*columns, batch.column(3), strict=True):
                    content = text.as_buffer().to_pybytes()
                    if not table.add(content, n, largest):
                        yield None, largest, n, content, level + 1
            for content, n, largest in zip(table.contents, table.rows, table.largest, strict=True):
                yield hashlib.sha256(content).hexdigest(), largest, n, None, level

        yield from _emitted(rows())

    return parts.repartition(F.xxhash64(F.lit(level), "text")).mapInArrow(group, _GROUP)


def text_groups(docs: DataFrame, room: int = TABLE_BYTES) -> DataFrame:
    """(sha256, keep_id, rows) for every distinct text of ``docs``, ASCII case ignored."""
    found = saved(_grouped(_combined(docs, room // 8), 0, room), "grace")
    done = found.where("text is null")
    level = 0
    while not found.where("text is not null").isEmpty():
        level += 1
        found = saved(_grouped(found.where("text is not null"), level, room), "grace")
        done = done.unionByName(found.where("text is null"))
    return done.select("sha256", "keep_id", "rows")


def exact_duplicates(docs: DataFrame, room: int = TABLE_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after lower-casing A to Z; a null text equals an
    empty one.  Of equal texts the row with the largest doc_id stays.  Rows without doc_id stay
    only if no row of their group has one.  Rows that repeat that largest doc_id all stay, as
    nothing tells them apart.  Only doc_id and text are read.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(1))
            hashes = pa.array([hashlib.sha256(t.lower()).hexdigest() for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), hashes], names=["doc_id", "text_sha256"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    repeated = saved(text_groups(docs, room).where("rows > 1"), "repeated").withColumnRenamed("sha256", "text_sha256")
    rows = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(digest, "doc_id long, text_sha256 string")
    return rows.join(repeated, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )
