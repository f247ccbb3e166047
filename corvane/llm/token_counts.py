"""Compute exact token counts without encoding whole documents.

A text's token count is the sum of the token counts of its pre-tokens. Each distinct pre-token in
the corpus is encoded once, and its count is joined to the per-document frequencies.

A ``tokenizer.json`` defines its own pre-tokenizer. In a SentencePiece BPE model, merges never span
a word and its trailing spaces, or cross a newline, so the pre-tokens are newlines and words with
their leading spaces.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from corvane.llm.support.batches import (
    get_batch_bytes,
    rebatch_by_text_size,
    sanitize_utf8,
)
from corvane.llm.support.json_tokenizer import JsonTokenizer
from corvane.llm.support.weighted_sums import Occurrences, sum_weights
from corvane.llm.support.words import WordSpans, byte_mask, concat_texts
from corvane.workspace import Stored

# SentencePiece's whitespace marker. It is also treated as a space when it appears in input text.
_SPACE_MARK = "▁"

# Maps a list of pre-tokens to the number of pieces each one encodes to.
PieceCounter = Callable[[list[bytes]], list[int]]


def count_tokens(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Replace ``text`` with its UTF-8 size, ``n_bytes``, and its token count, ``n_tokens``.

    ``model_file`` is either a ``.json`` file from the tokenizers library or a SentencePiece model.
    No BOS or EOS tokens are added. Special tokens within a text follow the library's behaviour:
    tokenizers counts each as one token, while SentencePiece treats them as ordinary text. Both
    counts are 0 for null and empty texts. Raises ValueError if the model does not support
    counting by pre-token.
    """
    model = Path(model_file).read_bytes()
    if Path(model_file).suffix == ".json":
        tokenizer = JsonTokenizer(model)
        pretokenize = tokenizer.occurrences
        load_counter = lambda: tokenizer.n_pieces
    else:
        _check_splittable(SentencePieceProcessor(model_proto=model))
        pretokenize = _pre_tokens
        load_counter = partial(_sentencepiece_counter, model)
    piece_counts = Stored(
        _with_piece_counts(_count_pretokens(docs, pretokenize), load_counter),
        "pre-tokens",
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    output_row = (
        F.struct("*").withField("n_bytes", n_bytes).dropFields("text", "n_tokens")
    )
    totals = sum_weights(docs, output_row, pretokenize, piece_counts.frame)
    return totals.select("row.*", F.col("total").cast("long").alias("n_tokens"))


def _check_splittable(tokenizer: SentencePieceProcessor) -> None:
    pieces = tokenizer.id_to_piece(list(range(tokenizer.get_piece_size())))
    if any(re.search(f"\n|[^{_SPACE_MARK}]{_SPACE_MARK}", piece) for piece in pieces):
        raise ValueError("The model has pieces that span words or lines")
    # Detect normalisation using leading, trailing and repeated spaces, a newline and a ligature.
    probe = " a  \nﬁ "
    preserves_text = tokenizer.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
    if not preserves_text or "<0x0A>" not in pieces:
        raise ValueError(
            "The model must have byte fallback, and only add a first space to a text"
        )


def _pre_tokens(texts: pa.Array) -> Occurrences:
    data, offsets = concat_texts(
        pc.replace_substring(texts, _SPACE_MARK, " "), before=b" "
    )
    is_space = byte_mask(data, b" ")
    is_newline = byte_mask(data, b"\n")
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | is_newline[1:] | is_newline[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    spans = WordSpans(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )
    (dictionary, codes), text_indices = spans.encoded(), spans.owners
    # The model only prepends a space to non-empty texts, so drop the one added to empty texts.
    in_nonempty_text = (np.diff(offsets) > 1)[text_indices]
    return Occurrences(
        dictionary,
        text_indices[in_nonempty_text],
        codes[in_nonempty_text],
        spans.counts,
    )


def _sentencepiece_counter(model: bytes) -> PieceCounter:
    tokenizer = SentencePieceProcessor(model_proto=model)
    # A leading newline never merges, so it isolates the pre-token from the model's prefix space.
    n_prefix_pieces = len(tokenizer.encode("\n"))

    def count_pieces(pretokens: list[bytes]) -> list[int]:
        prefixed = ["\n" + pretoken.decode() for pretoken in pretokens]
        return [
            len(pieces) - n_prefix_pieces
            for pieces in tokenizer.encode(prefixed, num_threads=1)
        ]

    return count_pieces


def _count_pretokens(
    docs: DataFrame, pretokenize: Callable[[pa.Array], Occurrences]
) -> DataFrame:
    """Return each distinct pre-token (``key``) with its corpus frequency (``load``)."""
    max_batch_bytes = get_batch_bytes(docs.sparkSession)

    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, max_batch_bytes):
            occurrences = pretokenize(batch["text"])
            counts = np.bincount(occurrences.codes, minlength=len(occurrences.keys))
            yield pa.record_batch({"key": occurrences.keys, "load": counts}).filter(
                counts > 0
            )

    texts = docs.select(sanitize_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(count_per_batch, "key binary, load long")
    return partial_counts.groupBy("key").agg(F.sum("load").alias("load"))


def _with_piece_counts(
    vocabulary: DataFrame, load_counter: Callable[[], PieceCounter]
) -> DataFrame:
    @F.arrow_udf("long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load_counter()
        for pretokens in batches:
            yield pa.array(
                counter(pretokens.to_numpy(zero_copy_only=False).tolist()), pa.int64()
            )

    return vocabulary.withColumn("weight", count_pieces("key"))
