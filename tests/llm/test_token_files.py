"""Tests for token files against a reference tokenizer that encodes each full text separately."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tapemart.llm import tokenizing
from tapemart.llm.token_files import TokenFile, read_document_index, write_token_files
from tests.llm.samples import documents, random_text


def encode_with_reference_tokenizer(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 20_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    alphabet = [
        *"  \n\n\t\r.,'!aZs09é×ß漢😀\u00a0\u0085\u2003\u3000\x00\x1c",
        "'ll",
        "the",
        "<|endoftext|>",
        "...",
    ]
    texts = [None, "", "a", " "] + [
        "".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(4000)
    ]
    chunks = [
        texts[:2],
        *(texts[start : start + 300] for start in range(2, len(texts), 300)),
    ]
    batches = [pa.array(chunk, pa.string()) for chunk in chunks]
    encoded = map(
        tokenizing.BatchEncoder(Path(path).read_text(encoding="utf-8")).encode, batches
    )
    assert [
        tokens.tolist()
        for ids, offsets in encoded
        for tokens in np.split(ids, offsets[1:-1])
    ] == encode_with_reference_tokenizer(path, texts)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, tokenizer_path):
    rng = random.Random(2)
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "!!! ! the end id is also a token !"),
        (2, random_text(rng, 60_000)),
    ]
    rows += [(3, "twice"), (3, "twice")] + [
        (10**12 + 7 * i, random_text(rng, rng.randrange(40))) for i in range(200)
    ]
    folder = str(tmp_path / "token files")
    shuffled = documents(spark, rng.sample(rows, len(rows)))
    manifest = write_token_files(
        shuffled,
        folder,
        tokenizer_path,
        0,
        sequence_length=16,
        batch_sequences=4,
        files=5,
    )

    expected_index, expected_tokens = [], []
    for (doc_id, _), ids in zip(
        rows,
        encode_with_reference_tokenizer(tokenizer_path, [text for _, text in rows]),
    ):
        expected_index.append(
            (
                doc_id,
                len(expected_tokens),
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 0], "<u4")),
            )
        )
        expected_tokens += [*ids, 0]
    # An orphaned file left by a failed write attempt must not be read.
    Path(folder, "shard-00000000-stray.arrow").write_bytes(b"ARROW1")
    assert (
        sorted(
            map(tuple, read_document_index(spark, folder).collect()),
            key=lambda row: row[1],
        )
        == expected_index
    )

    actual_tokens = []
    for entry in manifest.orderBy("start").collect():
        with TokenFile(f"{folder}/{entry.file}") as file:
            assert len(file) == entry.n_sequences and entry.start == len(actual_tokens)
            for ids, mask in map(file.__getitem__, range(len(file))):
                assert len(ids) == len(mask) == 16
                actual_tokens += ids[mask.to_numpy(zero_copy_only=False)].tolist()
    assert actual_tokens == expected_tokens


def test_sequences_are_zero_copy_views_of_memory_mapped_file(
    spark, tmp_path, tokenizer_path
):
    docs = documents(spark, [(1, random_text(random.Random(3), 50_000))])
    [entry] = write_token_files(
        docs, str(tmp_path), tokenizer_path, end_id=70_000, batch_sequences=8
    ).collect()
    with TokenFile(f"{tmp_path}/{entry.file}") as file:
        allocated_before = pa.total_allocated_bytes()
        (middle_ids, _), (last_ids, mask) = file[len(file) // 2], file[-1]
        assert pa.total_allocated_bytes() == allocated_before
        assert middle_ids.dtype == np.uint32 and not middle_ids.flags.owndata
        assert last_ids[mask.true_count - 1] == 70_000


def test_empty_table(spark, tmp_path, tokenizer_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_path, 0
        ).count()
        == 0
    )
    assert read_document_index(spark, str(tmp_path)).count() == 0
