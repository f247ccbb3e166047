import os
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from corvane.llm import jobs
from corvane.llm.tables import read_corpus_table
from corvane.llm.token_counts import count_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, table, add_conflicting_columns
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


def reference_token_counts(rows, model_file):
    encode = SentencePieceProcessor(model_file=model_file).encode
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


def test_counts_match_full_text_tokenization(spark, small_dir, model_file):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row, row[2] > 4096) for row in reference_token_counts(rows, model_file)
    ]
    assert_same_rows(jobs.document_token_counts(spark, small_dir), expected)


def test_handles_edge_case_rows_and_whitespace_combinations(
    spark, small_batches, model_file
):
    combinations = [
        "".join(parts) for parts in product([" ", "\n", "▁", "a", ";\r"], repeat=4)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate([*combinations, " " * 100 + "a", "\n"])]
    counts_df = count_tokens(
        add_conflicting_columns(table(spark, rows), "n_tokens", "n_bytes"), model_file
    )
    expected = [(*row, "mine") for row in reference_token_counts(rows, model_file)]
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens", "key"), expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_tokenizer_counts_match_tokenizers_library(spark, small_batches, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    # Synthetic texts with the tokenizers' special tokens in every position.
    parts = [" ", "\n", "It's", "<|endoftext|>", "<|startoftext|>", "<|STARTOFTEXT|>"]
    rows = [*EDGE_CASE_ROWS, *enumerate(map("".join, product(parts, repeat=3)))]
    encode = Tokenizer.from_file(path).encode
    expected = [
        (n, len(encode(text or "", add_special_tokens=False))) for n, text in rows
    ]
    assert_same_rows(
        count_tokens(table(spark, rows), path).select("doc_id", "n_tokens"), expected
    )


def test_rejects_added_token_that_strips_whitespace(spark, tmp_path):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.add_tokens([AddedToken("<mask>", lstrip=True)])
    tokenizer.save(str(tmp_path / "masking.json"))
    with pytest.raises(ValueError, match="sum over its pre-tokens"):
        count_tokens(table(spark, []), tmp_path / "masking.json")


def test_empty_input(spark, model_file):
    assert count_tokens(table(spark, []), model_file).collect() == []
