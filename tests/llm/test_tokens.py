"""Tests for encoding, length statistics and binary records against the reference tokenizer."""

import json
import os
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    make_edge_case_rows,
    prose,
    texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillsight.llm import framing, jobs, lengths, records, tokens
from tillsight.storage.scratch import materialize

_TEXT_FRAGMENTS = [
    *" \n\t\r.,'s\x1c\x85\xa0 é×ɏ7中😀",
    "  ",
    "word",
    "Hello",
    "'ll",
    "<|endoftext|>",
]


def encode_texts(encoder, input_texts) -> list[list[int]]:
    return [ids.tolist() for ids in encoder.encode_each(input_texts)]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=4
    )
)
def test_per_word_encoding_matches_reference(encoder, plain_ids, input_texts):
    assert encode_texts(encoder, input_texts) == list(map(plain_ids, input_texts))


def test_batched_and_long_text_encoding_matches_reference(
    encoder, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "_BATCH_CHARACTERS", 9000)
    rng = random.Random(0)
    input_texts = ["".join(rng.choices(_TEXT_FRAGMENTS, k=n % 30)) for n in range(5000)]
    input_texts += [
        prose(1, 500),
        None,
        "x " + "a." * 5000,
        "x " + "a\n" * 5000,
        " " + "ab" * 5000,
    ]
    assert encode_texts(encoder, input_texts) == list(map(plain_ids, input_texts))


def test_default_vocabulary_supports_per_word_encoding():
    tokenizer_json = Path(
        os.environ["TOKENIZER_DIR"], tokens.DEFAULT_VOCABULARY
    ).read_text("utf-8")
    assert tokens._has_independent_words(json.loads(tokenizer_json))


def test_other_tokenizers_fall_back_to_full_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Two  Words, é."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(tokens.Encoder(spark, path), [text]) == [expected]


def test_length_profile_supports_any_truncation_limit(spark, encoder, plain_ids):
    rows = [*make_edge_case_rows(), *((100 + n, prose(n, n % 9)) for n in range(60))]
    token_counts = np.array([len(plain_ids(text)) for _, text in rows])
    profile = lengths.length_profile(
        with_conflicting_columns(texts(spark, rows), "n_tokens"), encoder
    )
    assert collect_sorted_rows(profile) == [
        (
            limit,
            (token_counts == limit).sum(),
            (token_counts > limit).sum(),
            token_counts[token_counts > limit].sum(),
            (token_counts <= limit).mean(),
            np.minimum(token_counts, limit).sum(),
            len(token_counts),
            token_counts.sum(),
        )
        for limit in np.unique(token_counts)
    ]
    limits = [0, 5, 2048, 10**9]
    probabilities = [0, 0.5, 0.99, 1]
    assert collect_sorted_rows(lengths.truncation_report(profile, limits)) == [
        (
            limit,
            (token_counts > limit).sum(),
            np.minimum(token_counts, limit).sum(),
            token_counts.sum(),
        )
        for limit in limits
    ]
    quantiles = np.quantile(token_counts, probabilities, method="inverted_cdf")
    assert collect_sorted_rows(
        lengths.length_quantiles(profile, probabilities)
    ) == list(zip(probabilities, quantiles))


def test_empty_input_produces_no_lengths_or_records(spark, store, encoder):
    assert lengths.length_profile(texts(spark, []), encoder).isEmpty()
    assert jobs.store_tokens(store, texts(spark, [])).isEmpty()


def test_frame_layout():
    def pack_masked_crc(data: bytes) -> bytes:
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    payload = struct.pack("<qBBHH", 9, 1, 2, 300, 2)
    length = struct.pack("<Q", 14)
    record = length + pack_masked_crc(length) + payload + pack_masked_crc(payload)
    assert framing.encode_record(9, np.array([300, 2])) == record
    assert struct.pack("<BI", 4, 70_000) in framing.encode_record(9, np.array([70_000]))


def test_records_round_trip_in_order_and_shuffled(spark, store, encoder, plain_ids):
    rows = [*make_edge_case_rows(), *((100 + n, prose(n)) for n in range(60))]
    random.Random(0).shuffle(rows)
    documents = with_conflicting_columns(texts(spark, rows), "digest", "origin")
    index = records.write_records(store, documents, encoder, end_id=2, file_bytes=1000)
    assert index.select("file").distinct().count() > 12

    stored_rows = sorted(
        records.read_records(store.reopened()).collect(), key=lambda row: row.start
    )
    sequences = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    expected = [(doc_id, [*plain_ids(text), 2]) for doc_id, text in rows]
    assert sorted(sequences, key=repr) == sorted(expected, key=repr)
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*doc_ids, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]

    shuffled, same_seed, other_seed = (
        records.read_shuffled(store, seed).collect() for seed in (1, 1, 2)
    )
    assert (
        shuffled == same_seed != other_seed
        and sorted(shuffled, key=lambda row: row.start) == stored_rows
    )


def test_ignores_orphan_files_and_detects_corruption(spark, store, encoder, tmp_path):
    records.write_records(
        store, texts(spark, [(0, "an earlier run")]), encoder, end_id=2
    )
    index = records.write_records(
        store, texts(spark, [(1, prose(1))]), encoder, end_id=2
    )
    file = Path(tmp_path, "store", index.first().file)
    file.with_name("left-by-a-lost-executor.rec").write_bytes(b"half a record")
    assert collect_sorted_rows(records.read_records(store), "doc_id") == [(1,)]

    # Deliberately corrupt the file: a flipped bit, a truncated record, a missing record.
    original = file.read_bytes()
    for corrupted in (
        original[:30] + bytes([original[30] ^ 1]) + original[31:],
        original[:-1],
        b"",
    ):
        file.write_bytes(corrupted)
        with pytest.raises(Exception, match="DamagedRecord"):
            records.read_records(store).collect()


def test_task_retries_do_not_duplicate_records(
    spark, store, encoder, tmp_path, monkeypatch
):
    def materialize_with_simulated_retry(df):
        df.collect()
        return materialize(df)

    monkeypatch.setattr(records, "materialize", materialize_with_simulated_retry)
    documents = texts(spark, [(n, prose(n)) for n in range(20)])
    records.write_records(store, documents, encoder, end_id=2)
    assert len(list(tmp_path.rglob("*.rec"))) == 2 * store.read("files").count()
    assert collect_sorted_rows(
        records.read_records(store), "doc_id"
    ) == collect_sorted_rows(documents, "doc_id")


def test_record_report(spark, small_dir, plain_ids):
    expected, offset = [], 0
    for doc_id, text in collect_sorted_rows(
        jobs.read_table(spark, small_dir, "documents"), "doc_id", "text"
    ):
        token_ids = np.array([*plain_ids(text), 2], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert collect_sorted_rows(jobs.token_records(spark, small_dir)) == expected
