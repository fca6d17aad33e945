"""Store token ids in binary files that support random access by document.

Directory layout:

- `dictionary.zstd`: a zstandard dictionary trained on token id arrays to improve compression of short documents;
- `shards/*.bin`: one zstandard frame per document, sorted by ascending `doc_id` within and across files;
- `index`: a Parquet table of `doc_id`, `shard`, the frame's `offset` and `size`, `n_tokens`, and `start`, the
  total token count of all preceding documents;
- `manifest.json`: the SHA-256 of the dictionary and the token id dtype. It is written last and serves as the
  success marker.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.files import HadoopFiles
from knotwork.llm.arrays import to_binary_array, lengths_to_bounds, run_starts
from knotwork.llm.corpus import document_texts, materialise
from knotwork.llm.tasks import map_blocks, map_partitions
from knotwork.llm.tokens import (
    ENCODED_BLOCK_BYTES,
    END_ID,
    ID_TYPE,
    get_cached_encoder,
    broadcast_tokenizer,
)
from knotwork.operators.keyed import add_running_totals
from knotwork.session import get_shuffle_partitions

SAMPLE_DOCUMENTS = 2000
DICTIONARY_BYTES = 64 << 10
# Longer texts gain little from a compression dictionary, so they are excluded from its training sample.
_SAMPLED_TEXT_BYTES = 8 << 10
_COMPRESSION_LEVEL = 3


@dataclass(frozen=True)
class _Serializer:
    """Tokenizes texts and serializes their token ids to bytes for compression."""

    tokenizer: Broadcast
    end_id: int
    id_type: str

    def __call__(self, texts: pa.Array) -> list[bytes]:
        ids, bounds = get_cached_encoder(self.tokenizer.value).encode_documents(
            texts, self.end_id
        )
        return to_binary_array(ids.astype(self.id_type), bounds).to_pylist()


def _train_dictionary(
    texts: DataFrame, serialize: _Serializer, sample_documents: int
) -> bytes:
    """Train a compression dictionary on at most `sample_documents` short documents, sampled by `doc_id` hash."""
    sample_key = F.pmod(F.xxhash64("doc_id"), max(texts.count(), 1))
    candidates = texts.filter(
        (sample_key < 2 * sample_documents)
        & (F.octet_length("text") <= _SAMPLED_TEXT_BYTES)
    )
    sample = candidates.orderBy(sample_key, "doc_id").limit(sample_documents)
    arrays = (
        map_blocks(sample, lambda block: [[serialize(block["text"])]], "ids binary")
        .toArrow()["ids"]
        .to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, arrays, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data; fall back to a raw content dictionary, which zstandard also accepts.
        return b"".join(arrays)[-DICTIONARY_BYTES:]


def _commit_shard(fs: FileSystem, temp_path: str, shard_path: str) -> None:
    """Rename a staged shard into place. HDFS rejects this if an earlier attempt committed; reuse its identical file."""
    try:
        fs.move(temp_path, shard_path)
    except OSError:
        if not fs.get_file_info(shard_path).is_file:
            raise


def _write_shard(
    address: str,
    drafts: str,
    serialize: _Serializer,
    dictionary: bytes,
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    """Write one partition and yield its index rows. The write is idempotent: staged in `drafts`, then renamed."""
    if (first_block := next(blocks, None)) is None:
        return
    fs, folder = FileSystem.from_uri(f"{address}/shards")
    name = f"{TaskContext.get().partitionId():07}.bin"
    temp_path = f"{FileSystem.from_uri(drafts)[1]}/{uuid4().hex}"
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    with fs.open_output_stream(temp_path) as file:
        for block in chain([first_block], blocks):
            arrays = serialize(block["text"])
            frames = [compressor.compress(array) for array in arrays]
            sizes = np.array([len(frame) for frame in frames])
            n_tokens = (
                np.array([len(array) for array in arrays])
                // np.dtype(serialize.id_type).itemsize
            )
            yield [
                block["doc_id"],
                [name] * len(block),
                file.tell() + lengths_to_bounds(sizes)[:-1],
                sizes,
                n_tokens,
            ]
            file.write(b"".join(frames))
    _commit_shard(fs, temp_path, f"{folder}/{name}")


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> None:
    """Encode each document with the `tokenizer.json` at `tokenizer_path`, append `end_id`, and write a new `folder`.

    Arrow must be able to access the folder from all executors, e.g. on a shared mount or HDFS. Token ids use 16
    bits if they fit, otherwise 32. Failed or duplicate task attempts do not affect the final output.

    A null or empty text encodes to just `end_id`. Null and duplicate document ids follow `corpus.deduplicate_by_id`,
    other columns are ignored, and empty input produces a complete folder with no shards.
    """
    spark = documents.sparkSession
    files = HadoopFiles(spark)
    texts = document_texts(documents)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    files.require_absent(folder)
    id_type = (
        "<u2"
        if max(get_cached_encoder(tokenizer_bc.value).vocabulary_size - 1, end_id)
        < 1 << 16
        else "<u4"
    )
    serialize = _Serializer(tokenizer_bc, end_id, id_type)
    dictionary = _train_dictionary(texts, serialize, sample_documents)

    files.make_folder(f"{folder}/shards")
    sorted_texts = texts.repartitionByRange(
        get_shuffle_partitions(spark), "doc_id"
    ).sortWithinPartitions("doc_id")
    schema = "doc_id long, shard string, offset long, size long, n_tokens long"
    with files.temporary_folder(folder, "_drafts") as staging_dir:
        files.make_folder(staging_dir)
        write = partial(
            _write_shard,
            files.address(folder),
            files.address(staging_dir),
            serialize,
            dictionary,
        )
        index = materialise(
            map_partitions(sorted_texts, write, schema, block_bytes=ENCODED_BLOCK_BYTES)
        )
    index_with_totals = add_running_totals(
        index, [], ["doc_id"], start=F.col("n_tokens")
    )
    index_with_totals.withColumn("start", F.expr("start - n_tokens")).write.parquet(
        f"{folder}/index"
    )

    files.write_bytes(f"{folder}/dictionary.zstd", dictionary)
    manifest = {
        "dictionary_sha256": sha256(dictionary).hexdigest(),
        "id_type": id_type,
        "end_id": end_id,
    }
    files.write_text(f"{folder}/manifest.json", json.dumps(manifest))


def _read_frames(
    address: str, dictionary: bytes, id_type: str, block: pa.RecordBatch
) -> Iterator[list]:
    """Decompress the frames referenced by a batch of index rows, coalescing contiguous frames into one read."""
    fs, folder = FileSystem.from_uri(f"{address}/shards")
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    shards = block["shard"].to_numpy(zero_copy_only=False)
    offsets = block["offset"].to_numpy()
    bounds, arrays = lengths_to_bounds(block["size"].to_numpy()), []
    for first, end in pairwise(
        [
            *np.flatnonzero(run_starts(shards) | run_starts(offsets - bounds[:-1])),
            len(block),
        ]
    ):
        with fs.open_input_file(f"{folder}/{shards[first]}") as file:
            frames = file.read_at(bounds[end] - bounds[first], offsets[first])
        arrays += [
            decompress(frames[start:stop])
            for start, stop in pairwise(bounds[first : end + 1] - bounds[first])
        ]
    n_tokens = np.array([len(array) for array in arrays]) // np.dtype(id_type).itemsize
    ids = np.frombuffer(b"".join(arrays), id_type).astype(ID_TYPE)
    yield [
        block["doc_id"],
        block["start"],
        n_tokens,
        to_binary_array(ids, lengths_to_bounds(n_tokens)),
    ]


def read_token_files(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit integers) from a folder of token files.

    `where` is a predicate on the index; only matching frames are read. Raises `ValueError` if the dictionary
    differs from the one used to write the files. Corrupt frames fail checksum validation.
    """
    files = HadoopFiles(spark)
    manifest = json.loads(files.read_text(f"{folder}/manifest.json"))
    dictionary = files.read_bytes(f"{folder}/dictionary.zstd")
    if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"{folder}/dictionary.zstd is not the dictionary of these token files"
        )
    # The index is much smaller than the frames it references, so repartition to keep its size from limiting parallelism.
    index = (
        spark.read.parquet(f"{folder}/index")
        .filter(where)
        .repartitionByRange(get_shuffle_partitions(spark), "doc_id")
    )
    read = partial(_read_frames, files.address(folder), dictionary, manifest["id_type"])
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_blocks(
        index.sortWithinPartitions("doc_id"), read, schema, sized_by="n_tokens"
    )
