"""Token ids in Arrow files of equal-length sequences.

The documents' ids, in ascending order of ``doc_id``, form one long row of
tokens.  Each file holds a stretch of it, cut into sequences of one length:

* ``part-N.arrow`` has the columns ``ids`` and ``mask``, both fixed-size lists.
  A sequence or a batch is found by arithmetic and read from the mapped file
  without copying.  ``mask`` is false where the last sequence is padded.
* ``part-N.documents.arrow`` has ``doc_id`` and ``n_tokens`` of each document in
  that stretch, in order.

Ids take two bytes where the vocabulary allows it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.encoding import encoder
from salesmart.llm.storage import locate, publish
from salesmart.runtime import materialize

SEQUENCES_PER_BATCH = 64
FILES_SCHEMA = "shard int, path string, n_documents long, n_tokens long"
DOCUMENTS_SCHEMA = "doc_id long, start long, ids binary"


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Encode every whole text and write the files; returns one row per file.

    ``end_id`` follows each document.  A null text counts as empty and so leaves
    only that id.  Rows that share a ``doc_id`` (or have none, which come first)
    are kept as documents of their own, ordered by text.  No documents, no files.
    A repeated task writes its file anew under the same name.
    """
    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_part(batches, folder, tokenizer, end_id, sequence_length)

    return materialize(ordered.mapInArrow(write, FILES_SCHEMA), "token-files")


def _write_part(batches, folder, tokenizer, end_id, length) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    shard, words = task.partitionId(), encoder(tokenizer)
    kind = np.dtype("<u2" if max(words.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4")
    store, root = locate(folder)
    store.create_dir(root)
    name = f"{root}/part-{shard:06d}"
    unfinished = f"{name}.attempt-{task.taskAttemptId()}"
    schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
    end, per_batch = np.array([end_id], kind), SEQUENCES_PER_BATCH * length
    doc_ids, sizes, waiting, n_waiting = [], [], [], 0

    def batch(flat: np.ndarray) -> pa.RecordBatch:
        whole = np.zeros(-(-len(flat) // length) * length, kind)
        whole[: len(flat)] = flat
        columns = (pa.array(whole), pa.array(np.arange(len(whole)) < len(flat)))
        return pa.record_batch([pa.FixedSizeListArray.from_arrays(c, length) for c in columns], schema=schema)

    with store.open_output_stream(unfinished) as sink, pa.ipc.new_file(sink, schema) as out:
        for rows in batches:
            doc_ids += rows.column("doc_id").to_pylist()
            for ids in words.encode(rows.column("text").to_pylist()):
                waiting += [ids.astype(kind), end]
                sizes.append(len(ids) + 1)
                n_waiting += len(ids) + 1
                if n_waiting >= per_batch:
                    flat = np.concatenate(waiting)
                    full = n_waiting // per_batch * per_batch
                    for at in range(0, full, per_batch):
                        out.write_batch(batch(flat[at : at + per_batch]))
                    waiting, n_waiting = [flat[full:]], n_waiting - full
        if n_waiting:
            out.write_batch(batch(np.concatenate(waiting)))
    if not sizes:
        store.delete_file(unfinished)
        return
    index = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array(sizes, pa.int64())})
    with store.open_output_stream(f"{unfinished}.documents") as sink, pa.ipc.new_file(sink, index.schema) as out:
        out.write_table(index)
    publish(store, f"{unfinished}.documents", f"{name}.documents.arrow")
    publish(store, unfinished, f"{name}.arrow")
    yield pa.record_batch(
        [pa.array([shard], pa.int32()), pa.array([name]), pa.array([len(sizes)]), pa.array([sum(sizes)])],
        names=["shard", "path", "n_documents", "n_tokens"],
    )


class TokenFile:
    """Random access to one file: any stretch of its ids, any sequence with its mask."""

    def __init__(self, folder: str, path: str):
        store, _ = locate(folder)
        local = store.type_name == "local"
        self._open = (lambda p: pa.memory_map(p)) if local else store.open_input_file
        self._file = pa.ipc.open_file(self._open(f"{path}.arrow"))
        self.length = self._file.schema.field("ids").type.list_size
        self.documents = pa.ipc.open_file(self._open(f"{path}.documents.arrow")).read_all()

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        batch = self._file.get_batch(number // SEQUENCES_PER_BATCH)
        ids, mask = (batch.column(c)[number % SEQUENCES_PER_BATCH].values for c in (0, 1))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` to before ``stop``; a view of the file unless they cross batches."""
        per_batch = SEQUENCES_PER_BATCH * self.length
        parts = []
        for number in range(start // per_batch, -(-stop // per_batch)):
            flat = self._file.get_batch(number).column(0).flatten().to_numpy()
            parts.append(flat[max(0, start - number * per_batch) : stop - number * per_batch])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Each document's ids from the files: ``doc_id``, ``start`` (tokens of all documents
    before it) and ``ids`` (little-endian unsigned 32-bit integers)."""
    listed = sorted(files.select("shard", "path", "n_tokens").collect())  # one row per file
    starts = accumulate((f.n_tokens for f in listed), initial=0)
    parts = spark.createDataFrame([(f.path, s) for f, s in zip(listed, starts)], "path string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part in rows.to_pylist():
                yield from _read_part(TokenFile(folder, part["path"]), part["start"])

    return parts.repartition(max(1, len(listed)), "path").mapInArrow(read, DOCUMENTS_SCHEMA)


def _read_part(file: TokenFile, first: int, max_tokens: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    sizes = file.documents.column("n_tokens").to_pylist()
    stops = list(accumulate(sizes))
    done = 0
    while done < len(sizes):
        upto = done + 1
        while upto < len(sizes) and stops[upto] - stops[done] < max_tokens:
            upto += 1
        starts = [stops[i] - sizes[i] for i in range(done, upto)]
        ids = [file.ids(a, b).astype("<u4").tobytes() for a, b in zip(starts, stops[done:upto])]
        yield pa.record_batch(
            [
                file.documents.column("doc_id").slice(done, upto - done).combine_chunks(),
                pa.array([first + s for s in starts], pa.int64()),
                pa.array(ids, pa.binary()),
            ],
            names=["doc_id", "start", "ids"],
        )
        done = upto
