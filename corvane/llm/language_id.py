"""Language identification with support for multilingual documents.

Each language is modeled as a distribution over hashed character n-grams, which gives every word a
likelihood per language. A document is a mixture whose proportions are fitted by expectation-
maximization (EM). A language is added only if its log-likelihood gain exceeds a penalty.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.llm.support.batches import (
    Fields,
    to_list_array,
    get_batch_bytes,
    apply_text_udf,
    rebatch_by_text_size,
    sanitize_utf8,
    with_struct_fields,
)
from corvane.llm.support.words import (
    count_pairs,
    concat_texts,
    longer_ngrams,
    split_normalized_words,
    splitmix64_mix,
)
from corvane.workspace import Stored

UNDETERMINED = "und"

_NGRAM_ORDER = 4
# Weight of the pooled distribution mixed into each language to cover its unseen n-grams.
_SMOOTHING_WEIGHT = 0.02
# Floor on a word's likelihood under any language, relative to its most likely language.
_MIN_LIKELIHOOD = 1e-6
_EM_STEPS = 12
# Cap the model size because it is copied to every task.
_MAX_WEIGHTS = 1 << 25

_RESULT_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Log-probabilities by n-gram bucket and language. A final row of zeros represents no n-gram."""

    languages: list[str]
    bucket_bits: int
    weights: np.ndarray

    def likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return likelihoods by language and word, relative to each word's most likely language."""
        starts, buckets = _ngram_buckets(words, self.bucket_bits)
        char_weights = sum(self.weights.take(row, axis=0) for row in buckets)
        # Each character appears in n-grams of every order, but should only count as evidence once.
        log_probs = np.add.reduceat(char_weights, starts).T.copy() / _NGRAM_ORDER
        return np.maximum(
            np.exp(log_probs - log_probs.max(axis=0)), np.float32(_MIN_LIKELIHOOD)
        )


def fit_language_profiles(
    examples: DataFrame, bucket_bits: int = 17
) -> LanguageProfiles:
    """Fit n-gram profiles on (text, lang) rows, using ``2 ** bucket_bits`` buckets per language.

    Rows with a null ``lang`` or no letters are ignored. If no rows remain, the only language is
    `UNDETERMINED`. Raises ValueError if there are too many languages for the number of buckets.
    """
    limit = get_batch_bytes(examples.sparkSession)
    labeled = examples.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitize_utf8("text").alias("text")
    )
    count_partition = partial(_count_ngrams, limit, bucket_bits)
    partial_counts = labeled.mapInArrow(
        count_partition, "lang string, bucket long, n double"
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    stored = Stored(totals, "n-grams", n_languages=F.count_distinct("lang"))
    if stored["n_languages"] << bucket_bits > _MAX_WEIGHTS:
        raise ValueError(f"{stored['n_languages']} languages need a lower bucket_bits")
    table = stored.frame.toArrow()
    stored.release()

    languages = sorted(table["lang"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.zeros((1 << bucket_bits, len(languages)))
    lang_indices = pc.index_in(table["lang"], pa.array(languages))
    counts[table["bucket"].to_numpy(), lang_indices.to_numpy()] = table["n"].to_numpy()
    lang_probs = counts / np.maximum(counts.sum(axis=0), 1)
    pooled_probs = lang_probs.mean(axis=1, keepdims=True) + 1 / (
        counts.sum() + len(counts)
    )
    # Only ratios between languages matter, and these stay small enough for single precision.
    weights = np.log(
        (1 - _SMOOTHING_WEIGHT) * lang_probs / pooled_probs + _SMOOTHING_WEIGHT
    )
    padded = np.pad(weights, ((0, 1), (0, 0))).astype(np.float32)
    return LanguageProfiles(languages, bucket_bits, padded)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 3.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, an array of (lang, share) by descending share.

    Each additional language must raise the log-likelihood of an n-word text by
    ``penalty * ln(n + 1)``. ``lang_pred`` is the language with the largest share, with ties broken
    by name. ``score`` is that share times the language's probability against the excluded
    languages, which is lower for short texts.

    Null texts and texts without letters get `UNDETERMINED`, a score of 0 and no languages.
    """
    # Memory usage scales with the number of words times the number of languages.
    limit = (
        get_batch_bytes(docs.sparkSession) // (1 + len(profiles.languages) // 8) or 1
    )
    identify = partial(_identify_batch, profiles, penalty)
    return with_struct_fields(
        docs, apply_text_udf("text", identify, _RESULT_SCHEMA, limit)
    )


def _ngram_buckets(
    words: pa.Array, bits: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each delimited word's start offset and, per order, the n-gram bucket at each character."""
    delimited = (
        concat_texts(words, before=b"^", after=b"$")[0].decode().encode("utf-32-le")
    )
    characters = np.frombuffer(delimited, np.uint32)
    starts = np.flatnonzero(characters == ord("^"))
    char_offsets = np.arange(len(characters)) - np.repeat(
        starts, np.diff(starts, append=len(characters))
    )

    def iter_buckets_by_order() -> Iterator[np.ndarray]:
        tokens = splitmix64_mix(characters.astype(np.uint64))
        ngrams = np.zeros_like(tokens)
        for history_length in range(_NGRAM_ORDER):
            ngrams = longer_ngrams(ngrams, tokens)
            yield np.where(
                char_offsets >= history_length,
                (ngrams >> 64 - bits).view(np.int64),
                1 << bits,
            )

    return starts, iter_buckets_by_order()


def _count_ngrams(
    limit: int, bits: int, arriving: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(arriving, limit):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            vocabulary, codes = split_normalized_words(texts, digits=False).encoded()
            lengths = pc.utf8_length(vocabulary.cast(pa.string())).to_numpy() + 2
            weights = np.repeat(np.bincount(codes).astype(np.float64), lengths)
            buckets = _ngram_buckets(vocabulary, bits)[1]
            counts = sum(np.bincount(row, weights, (1 << bits) + 1) for row in buckets)[
                :-1
            ]
            nonzero_buckets = np.flatnonzero(counts)
            if len(nonzero_buckets):
                langs = pa.repeat(lang, len(nonzero_buckets))
                yield pa.record_batch(
                    {
                        "lang": langs,
                        "bucket": nonzero_buckets,
                        "n": counts[nonzero_buckets],
                    }
                )


@dataclass(frozen=True)
class _Evidence:
    """Counts and likelihoods of each text's distinct words. ``sizes`` holds their number per text."""

    sizes: np.ndarray
    counts: np.ndarray
    likelihoods: np.ndarray

    def of(self, text_mask: np.ndarray) -> "_Evidence":
        word_mask = np.repeat(text_mask, self.sizes)
        likelihoods = self.likelihoods.compress(word_mask, axis=1)
        return _Evidence(self.sizes[text_mask], self.counts[word_mask], likelihoods)

    def sums(self, values: np.ndarray | float) -> np.ndarray:
        """Sum ``values`` over the words of each text, weighted by word count."""
        return np.add.reduceat(
            values * self.counts, np.cumsum(self.sizes) - self.sizes, axis=-1
        )

    def fit(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return shares by language and text, plus log-likelihoods. Zero shares stay zero."""
        n_words = self.sums(1.0)
        shares = shares / shares.sum(axis=0)
        for _ in range(_EM_STEPS):
            posteriors = np.repeat(shares, self.sizes, axis=1) * self.likelihoods
            posteriors /= posteriors.sum(axis=0)
            shares = self.sums(posteriors) / n_words
            # Flush tiny shares to zero to avoid slow arithmetic on denormal numbers.
            shares[shares < 1e-20] = 0
        mixture_likelihoods = (
            np.repeat(shares, self.sizes, axis=1) * self.likelihoods
        ).sum(axis=0)
        return shares, self.sums(np.log(mixture_likelihoods))


def _identify_batch(
    profiles: LanguageProfiles, penalty: float, texts: pa.Array
) -> Fields:
    has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
    words = split_normalized_words(pc.if_else(has_letter, texts, None), digits=False)
    vocabulary, codes = words.encoded()
    text_indices, codes, counts = count_pairs(words.owners, codes)
    nonempty_rows = np.flatnonzero(words.counts)
    likelihoods = profiles.likelihoods(vocabulary).take(codes, axis=1)
    evidence = _Evidence(
        np.bincount(text_indices)[nonempty_rows], counts.astype(np.float32), likelihoods
    )

    lang_loglik = evidence.sums(np.log(likelihoods)).astype(np.float64)
    shares = _select_language_mixture(
        evidence, lang_loglik, penalty * np.log1p(words.counts[nonempty_rows])
    )
    ranking = np.argsort(-shares, axis=0, kind="stable")
    columns = np.arange(len(nonempty_rows))
    log_odds = np.logaddexp.reduce(
        np.where(shares > 0, -np.inf, lang_loglik - lang_loglik[ranking[0], columns])
    )

    labels = np.array([*profiles.languages, UNDETERMINED], object)
    predictions = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    predictions[nonempty_rows] = ranking[0]
    scores[nonempty_rows] = shares[ranking[0], columns] * np.exp(
        -np.logaddexp(0, log_odds)
    )
    sorted_shares = np.take_along_axis(shares, ranking, axis=0).T
    language_fields = {
        "lang": pa.array(labels[ranking.T[sorted_shares > 0]], pa.string()),
        "share": sorted_shares[sorted_shares > 0],
    }
    return {
        "lang_pred": labels[predictions],
        "score": np.where(labels[predictions] == UNDETERMINED, 0, scores),
        "languages": to_list_array(
            nonempty_rows[np.nonzero(sorted_shares)[0]], len(texts), language_fields
        ),
    }


def _select_language_mixture(
    evidence: _Evidence, lang_loglik: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return each text's shares under the best-scoring top-k subset of the full mixture's languages."""
    full_shares, full_loglik = evidence.fit(np.ones(lang_loglik.shape, np.float32))
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    best_loglik = lang_loglik.max(axis=0)
    best_shares = (
        np.arange(len(lang_loglik))[:, None] == lang_loglik.argmax(axis=0)
    ).astype(np.float64)
    for k in range(2, len(lang_loglik) + 1):
        can_improve = full_loglik - (k - 1) * penalties > best_loglik
        if not can_improve.any():
            break
        shares, loglik = evidence.of(can_improve).fit(
            (full_shares * (ranks < k))[:, can_improve]
        )
        candidates = np.flatnonzero(can_improve)
        loglik = loglik - (k - 1) * penalties[candidates]
        improved = loglik > best_loglik[candidates]
        best_shares[:, candidates[improved]], best_loglik[candidates[improved]] = (
            shares[:, improved],
            loglik[improved],
        )
    return best_shares / best_shares.sum(axis=0)
