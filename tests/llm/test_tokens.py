"""Tests for tokenization and token file I/O."""

import json
import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem
from tokenizers import Tokenizer, normalizers

from knotwork.llm import token_files, tokens
from knotwork.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, token_file_report
from knotwork.llm.token_files import read_token_files, write_token_files
from knotwork.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
)

_PARTS = [
    *"aZ7.,!(@'é×÷Σİ字😀 \n\t\r\x1c\x85\xa0\u0301  \u3000\0",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]
_TEXTS = st.lists(
    st.one_of(st.sampled_from(_PARTS), st.characters(codec="utf-8")), max_size=30
).map("".join)


def expected_token_ids(tokenizer_name, texts):
    """Return each text's token IDs as a uint32 array, with the EOS token appended."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }


def expected_token_files(texts):
    ids = dict(sorted(expected_token_ids(WORD_TOKENIZER, texts).items()))
    starts = accumulate(map(len, ids.values()), initial=0)
    return {
        doc_id: (start, len(ids[doc_id]), ids[doc_id].tobytes())
        for doc_id, start in zip(ids, starts)
    }


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def pair(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return Encoder(tokenizer.to_str()), tokenizer


@settings(deadline=None, max_examples=500)
@given(st.lists(_TEXTS, min_size=1, max_size=4))
def test_fragment_encoding_matches_full_text_encoding(pair, texts):
    assert pair[0].cuts_texts
    assert_same_ids(*pair, texts)


def test_encoder_cache_is_bounded(pair, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED", 50)
    for seed in range(3):
        assert_same_ids(*pair, [random_text(seed, 400)])
    assert len(pair[0]._known) <= 50


def test_texts_are_not_split_with_prepend_normalizer():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("_")
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.cuts_texts
    assert_same_ids(encoder, tokenizer, ["One, two.\nThree", ""])


def test_edge_case_documents_round_trip_through_token_files(spark, tmp_path):
    output_dir = str(tmp_path / "token files")
    write_token_files(
        make_edge_case_documents(spark), output_dir, get_tokenizer_path(WORD_TOKENIZER)
    )
    expected = expected_token_files(EDGE_CASE_TEXTS)
    assert (
        collect_by_id(read_token_files(spark, output_dir), "start", "n_tokens", "ids")
        == expected
    )
    filtered_df = read_token_files(spark, output_dir, "doc_id IN (2, 4)")
    assert collect_by_id(filtered_df, "ids") == {
        doc_id: expected[doc_id][2] for doc_id in (2, 4)
    }

    with pytest.raises(FileExistsError):
        write_token_files(
            make_edge_case_documents(spark),
            output_dir,
            get_tokenizer_path(WORD_TOKENIZER),
        )
    Path(output_dir, "dictionary.zstd").write_bytes(b"another dictionary")
    Path(output_dir, ".dictionary.zstd.crc").unlink()
    with pytest.raises(ValueError, match="not the dictionary"):
        read_token_files(spark, output_dir)


def test_shard_write_retries_are_idempotent(spark, tmp_path, monkeypatch):
    write_shard = token_files._write_shard
    texts = {doc_id: random_text(doc_id, 30) for doc_id in range(40)}

    def write_shard_with_retries(*args):
        # Simulate two failed attempts: one stops mid-write, and one is lost after renaming its file.
        fixed_args, blocks = args[:-1], list(args[-1])
        next(write_shard(*fixed_args, iter(blocks)), None)
        list(write_shard(*fixed_args, iter(blocks)))
        return write_shard(*fixed_args, iter(blocks))

    monkeypatch.setattr(token_files, "_write_shard", write_shard_with_retries)
    output_dir = tmp_path / "tokens"
    write_token_files(
        make_documents(spark, texts),
        str(output_dir),
        get_tokenizer_path(WORD_TOKENIZER),
    )
    assert collect_by_id(
        read_token_files(spark, str(output_dir)), "start", "n_tokens", "ids"
    ) == expected_token_files(texts)
    assert {path.name for path in output_dir.iterdir() if path.is_dir()} == {
        "shards",
        "index",
    }
    assert {path.suffix for path in (output_dir / "shards").iterdir()} == {".bin"}


def test_failed_rename_raises_only_if_shard_is_missing(tmp_path):
    filesystem = Mock(
        move=Mock(side_effect=OSError("refused")),
        get_file_info=LocalFileSystem().get_file_info,
    )
    shard_path = tmp_path / "0000000.bin"
    with pytest.raises(OSError, match="refused"):
        token_files._commit_shard(filesystem, "draft", str(shard_path))
    shard_path.touch()
    token_files._commit_shard(filesystem, "draft", str(shard_path))


def test_handles_empty_table_and_token_ids_over_16_bits(spark, tmp_path):
    write_token_files(
        make_documents(spark, []),
        f"{tmp_path}/none",
        get_tokenizer_path(WORD_TOKENIZER),
    )
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0
    write_token_files(
        make_documents(spark, [""]),
        f"{tmp_path}/wide",
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=70_000,
    )
    assert collect_by_id(read_token_files(spark, f"{tmp_path}/wide"), "ids") == {
        0: (70_000).to_bytes(4, "little")
    }


def test_job_writes_ordered_frames_that_decompress_with_only_the_dictionary(
    spark, corpus_dir, corpus, tmp_path
):
    output_dir = tmp_path / "tokens"
    expected = expected_token_files(corpus)
    report = collect_by_id(
        token_file_report(spark, corpus_dir, str(output_dir)),
        "start",
        "n_tokens",
        "ids_crc32",
    )
    assert report == {
        doc_id: (start, count, zlib.crc32(ids))
        for doc_id, (start, count, ids) in expected.items()
    }

    index = (
        pq.read_table(output_dir / "index")
        .sort_by([("shard", "ascending"), ("offset", "ascending")])
        .to_pylist()
    )
    assert [row["doc_id"] for row in index] == sorted(corpus)
    dictionary = zstandard.ZstdCompressionDict(
        (output_dir / "dictionary.zstd").read_bytes()
    )
    id_type = json.loads((output_dir / "manifest.json").read_text())["id_type"]
    compressed_sizes = np.zeros(2)
    for row in (row for row in index if row["n_tokens"] < 300):
        frame = (output_dir / "shards" / row["shard"]).read_bytes()[row["offset"] :][
            : row["size"]
        ]
        token_bytes = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert (
            np.frombuffer(token_bytes, id_type).astype("<u4").tobytes()
            == expected[row["doc_id"]][2]
        )
        compressed_sizes += len(frame), len(
            zstandard.ZstdCompressor(write_checksum=True).compress(token_bytes)
        )
    assert compressed_sizes[0] < 0.9 * compressed_sizes[1]
