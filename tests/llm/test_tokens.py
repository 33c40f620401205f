from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyflow.llm.queries import COUNTING_VOCABULARY, TRAINING_VOCABULARY
from tallyflow.llm.token_counts import count_tokens, find_whole_tokens
from tallyflow.llm.token_files import read_token_files, write_token_files
from tallyflow.llm.tokenizing import Encoder, vocabulary_path, worker_encoder
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, sort_by_id

WHITE_SPACE = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
]
FRAGMENTS = [
    *WHITE_SPACE,
    *" \n" * 10,
    *"aé字Σ1.!\u0301\u180e\u200b",
    "'s",
    "<|endoftext|>",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [COUNTING_VOCABULARY, TRAINING_VOCABULARY])
def test_token_counts_match_reference_tokenizer(spark, corpus, name):
    expected = [
        (doc_id, len((text or "").encode()), len(get_reference_token_ids(name, text)))
        for doc_id, text in corpus
    ]
    assert_rows_equal(
        count_tokens(documents(spark, corpus), vocabulary_path(name)), expected
    )


def test_whole_tokens_exclude_entries_unreachable_by_bpe_merges():
    vocabulary = {
        token: index for index, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert find_whole_tokens(tokenizer) == vocabulary.keys() - {"abc"}


@pytest.mark.parametrize("name", [COUNTING_VOCABULARY, TRAINING_VOCABULARY])
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=8))
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder = worker_encoder(Path(vocabulary_path(name)).read_bytes())
    encoded = encoder.encode(pa.array(texts, pa.string()), end_id=2)
    assert [row.tolist() for row in encoded] == [
        [*get_reference_token_ids(name, text), 2] for text in texts
    ]


def test_encodes_full_text_when_tokens_span_whitespace():
    tokenizer = Tokenizer(models.BPE({"o": 0, "f": 1, " ": 2, "f ": 3}, [("f", " ")]))
    encoded = Encoder(tokenizer.to_str().encode()).encode(pa.array(["of of"]), end_id=9)
    assert encoded[0].tolist() == [0, 3, 0, 1, 9]


def test_token_files_store_documents_contiguously_in_id_order(spark, corpus, work):
    output_dir = work / "odd name%41"
    write_token_files(
        documents(spark, corpus), output_dir, vocabulary_path(TRAINING_VOCABULARY), 2
    )
    doc_ids, starts, sizes, ids = zip(
        *collect_rows(read_token_files(output_dir).orderBy("start"))
    )

    assert list(doc_ids) == [doc_id for doc_id, _ in sort_by_id(corpus)]
    assert list(starts) == [0, *accumulate(sizes)][:-1]
    encoded = (
        np.array([*get_reference_token_ids(TRAINING_VOCABULARY, text), 2], "<u4")
        for _, text in corpus
    )
    assert_rows_equal(
        zip(doc_ids, ids),
        [(row[0], token_ids.tobytes()) for row, token_ids in zip(corpus, encoded)],
    )

    shards = sorted(Path(output_dir.path).glob("*.tokens"))
    assert len(shards) > 1
    all_token_ids = np.concatenate([np.memmap(path, "<u2", "r") for path in shards])
    assert all_token_ids.astype("<u4").tobytes() == b"".join(ids)
    offsets = [np.memmap(path.with_suffix(".offsets"), "<u8", "r") for path in shards]
    assert np.concatenate(list(map(np.diff, offsets))).tolist() == list(sizes)


def test_token_ids_above_16_bits_use_wider_dtype(spark, work, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"low": 0, "?": 1}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(path := str(tmp_path / "tiny.json"))
    write_token_files(
        documents(spark, [(1, "low high")]), work / "out", path, end_id=70_000
    )
    expected = np.array([0, 1, 70_000], "<u4").tobytes()
    assert_rows_equal(read_token_files(work / "out"), [(1, 0, 3, expected)])


def test_empty_input_produces_no_counts_or_shards(spark, work):
    empty_df = documents(spark, [])
    tokenizer_path = vocabulary_path(TRAINING_VOCABULARY)
    assert_rows_equal(count_tokens(empty_df, tokenizer_path), [])
    write_token_files(empty_df, work / "out", tokenizer_path, 2)
    assert_rows_equal(read_token_files(work / "out"), [])
