"""Read and write token ids as Arrow IPC files of fixed-length sequences that a trainer can memory-map.

Each file is an Arrow stream with a footer that indexes its batches. Batches are uncompressed and, except for
the last, have the same number of rows, which allows zero-copy random access to any sequence.
Documents are packed contiguously and may span sequences. Each row contains:

- ``input_ids``: a fixed-size list of unsigned integers, 16 bits wide if the vocabulary allows;
- ``attention_mask``: a fixed-size list of bits, false only for the padding in a file's last sequence;
- ``doc_ids`` and ``doc_ends``: the documents that end in this sequence and their exclusive end offsets.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tapemart.llm.arrays import to_list_array, split_batches
from tapemart.llm.corpus import select_text_columns
from tapemart.llm.files import MANIFEST, task_attempt_file_name, create, open_file
from tapemart.llm.tokenizing import BatchEncoder
from tapemart.operators.skew import spread_out
from tapemart.sources.folders import qualify_path, make_folder

_MANIFEST_SCHEMA = "file string, n_documents long, n_sequences long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
    files: int | None = None,
) -> DataFrame:
    """Tokenize texts without truncation, append ``end_id`` to each, and write them to a new folder in ``doc_id`` order.

    Documents are range-partitioned by id, with one file per partition. ``files`` sets the partition count,
    which Spark otherwise chooses by size. Returns the manifest (see ``read_manifest``).

    A null or empty text produces only ``end_id``. Rows are not deduplicated; rows with the same id
    are ordered by a hash of their text, and null ids sort first. Other columns are ignored.
    Empty input produces an empty manifest and no token files.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    make_folder(spark, folder)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = BatchEncoder(
                tokenizer_broadcast.value["definition"]
            )
        encoder = tokenizer_broadcast.value["encoder"]
        id_dtype = np.uint16 if max(encoder.highest_id, end_id) < 2**16 else np.uint32
        packed_batches = _pack_sequences(
            _encode_documents(batches, encoder, end_id),
            id_dtype,
            sequence_length,
            batch_sequences,
        )
        if (first_batch := next(packed_batches, None)) is None:
            return
        entry = {
            "file": task_attempt_file_name(".arrow"),
            "n_documents": 0,
            "n_sequences": 0,
            "n_tokens": 0,
        }
        with create(f"{folder}/{entry['file']}") as sink, pa.ipc.new_file(
            sink, first_batch.schema
        ) as writer:
            for sequences in chain([first_batch], packed_batches):
                writer.write_batch(sequences)
                entry["n_documents"] += len(sequences["doc_ids"].values)
                entry["n_sequences"] += sequences.num_rows
                entry["n_tokens"] += sequences["attention_mask"].values.true_count
        yield pa.RecordBatch.from_pylist([entry])

    texts = select_text_columns(docs).withColumn("tie", xxhash64("text"))
    sort_keys = ("doc_id", "tie")
    partitioned_df = (
        texts.repartitionByRange(files, *sort_keys)
        if files
        else texts.repartitionByRange(*sort_keys)
    )
    partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: BatchEncoder, end_id: int
) -> Iterator[tuple]:
    """Yield the token ids, document ids and exclusive document end offsets for each batch."""
    for batch in split_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        yield np.insert(ids, offsets[1:], end_id), batch["doc_id"], offsets[
            1:
        ] + np.arange(1, len(offsets))


def _pack_sequences(
    encoded_batches: Iterable[tuple],
    id_dtype: type,
    sequence_length: int,
    batch_sequences: int,
) -> Iterator[pa.RecordBatch]:
    """Pack encoded documents into batches of fixed-length sequences. The last batch may be smaller."""
    ids = np.zeros(0, id_dtype)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.zeros(0, np.int64)
    tokens_per_batch = sequence_length * batch_sequences
    for new_ids, new_doc_ids, new_doc_ends in encoded_batches:
        doc_ends = np.concatenate([doc_ends, new_doc_ends + len(ids)])
        ids = np.concatenate([ids, new_ids.astype(id_dtype)])
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        while len(ids) >= tokens_per_batch:
            num_complete = np.searchsorted(doc_ends, tokens_per_batch, "right")
            yield _sequences(
                ids[:tokens_per_batch],
                doc_ids[:num_complete],
                doc_ends[:num_complete],
                sequence_length,
            )
            ids = ids[tokens_per_batch:]
            doc_ids = doc_ids[num_complete:]
            doc_ends = doc_ends[num_complete:] - tokens_per_batch
    if len(ids):
        yield _sequences(ids, doc_ids, doc_ends, sequence_length)


def _sequences(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % sequence_length)
    padded_ids = np.pad(ids, padding)
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded_ids) + 1, sequence_length), "right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded_ids, sequence_length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(ids), bool), padding), sequence_length
            ),
            "doc_ids": to_list_array(doc_ids, list_offsets),
            "doc_ends": to_list_array(
                ((doc_ends - 1) % sequence_length + 1).astype(np.int32), list_offsets
            ),
        }
    )


class TokenFile:
    """Random-access reader for the sequences in one token file. Local files are memory-mapped."""

    def __init__(self, path: str) -> None:
        self._source = open_file(path)
        self._reader = pa.ipc.open_file(self._source)
        self._batch_sequences = self._reader.get_batch(0).num_rows
        num_full_batches = self._reader.num_record_batches - 1
        self._sequences = (
            num_full_batches * self._batch_sequences
            + self._reader.get_batch(num_full_batches).num_rows
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._sequences

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence as zero-copy views."""
        batch_idx, row = divmod(range(len(self))[index], self._batch_sequences)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
        """For each batch, yield the ids of the documents that end in it and the complete token ids of each."""
        pending_chunks = []
        for batch_idx in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_idx)
            row_starts = (
                pc.list_parent_indices(batch["doc_ends"]).to_numpy()
                * batch["input_ids"].type.list_size
            )
            doc_ends = row_starts + batch["doc_ends"].flatten().to_numpy()
            *completed, remainder = np.split(
                batch["input_ids"].flatten().to_numpy(), doc_ends
            )
            if completed:
                yield batch["doc_ids"].flatten(), [
                    np.concatenate([*pending_chunks, completed[0]]),
                    *completed[1:],
                ]
                pending_chunks = []
            pending_chunks.append(remainder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` with ``n_documents``, ``n_sequences``, ``n_tokens`` and its token offset ``start``."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")
    return manifest.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    )


def read_document_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all token files and return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` is the document's global token offset, excluding padding. The checksum covers the
    document's token ids, including the EOS token, as little-endian 32-bit integers.
    """
    folder = qualify_path(spark, folder)

    def index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with TokenFile(f"{folder}/{entry['file']}") as file:
                for doc_ids, documents in file.documents():
                    counts = np.array([len(ids) for ids in documents], np.int64)
                    checksums = np.array(
                        [zlib.crc32(ids.astype("<u4")) for ids in documents], np.int64
                    )
                    columns = [
                        doc_ids,
                        start + np.cumsum(counts) - counts,
                        counts,
                        checksums,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids_crc32"]
                    )
                    start += counts.sum()

    entries = spread_out(read_manifest(spark, folder).select("file", "start"), "file")
    return entries.mapInArrow(
        index_files, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
