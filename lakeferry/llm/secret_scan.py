"""Detect credentials in text using regex patterns and a randomness score.

Two character-level Markov models are trained from labelled strings, one on random strings and one
on ordinary identifiers. A token of any length is flagged as a secret if it is far more likely under
the first. Training aggregates in Spark, so only a bounded count table is collected to the driver,
and scanning needs no shuffle.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeferry.llm.documents import (
    drop_null_ids,
    sample_rows,
    select_texts,
    sanitized_text,
)

# Maps each kind to (regex, minimum secret length). The regex's last group captures the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM = "random"
KINDS = (*SECRET_PATTERNS, RANDOM)
# The space represents the start of a string and any character that is not valid in a token.
ALPHABET = " " + string.ascii_letters + string.digits + "+/_-"
PRIOR_WEIGHT = 20.0
# Cap on a single character's log-likelihood ratio, however rare it is in either class.
MAX_BITS = 4.5
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, secret_start: long>>"

_CHAR_CODES = np.array([max(ALPHABET.find(chr(byte)), 0) for byte in range(256)])
_ANY_SECRET_PATTERN = "|".join(pattern for pattern, _ in SECRET_PATTERNS.values())
_TOKEN_END = re.compile(rf"[^{ALPHABET[1:]}]|\Z")
_BLOCK_CHARS = 1 << 16
_ROUNDING_TOLERANCE = 1.001


class Span(NamedTuple):
    """A finding as a half-open code point range. ``secret_start`` skips any assignment prefix."""

    kind: str
    start: int
    end: int
    secret_start: int


def _encode(value: str) -> np.ndarray:
    return _CHAR_CODES[np.frombuffer(value.encode("ascii", "replace"), np.uint8)]


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios of the random to the ordinary model, per context and character."""

    log_ratios: np.ndarray

    def evidence(self, token: str) -> float:
        """Return the log-likelihood ratio of ``token`` in bits; positive means random.

        Each distinct transition counts once, so a long placeholder such as ``xxxx`` does not
        score as random.
        """
        width = self.log_ratios.ndim
        codes = _encode(" " * (width - 1) + token)
        columns = [codes[shift : shift + len(token)] for shift in range(width)]
        transitions = np.unique(np.ravel_multi_index(columns, self.log_ratios.shape))
        return float(self.log_ratios.take(transitions).sum())

    def random_tokens(
        self, text: str, min_evidence: float
    ) -> Iterator[tuple[int, int]]:
        """Yield the bounds of each token (``ALPHABET`` run) with at least ``min_evidence`` bits."""
        offset = 0
        while offset < len(text):
            block = text[offset : _TOKEN_END.search(text, offset + _BLOCK_CHARS).end()]
            for start, end in self._candidates(block, min_evidence):
                if self.evidence(block[start:end]) >= min_evidence:
                    yield offset + start, offset + end
            offset += len(block)

    def _candidates(self, text: str, min_evidence: float) -> list[list[int]]:
        """Prefilter tokens by the sum of their positive log ratios, an upper bound on evidence."""
        order = self.log_ratios.ndim - 1
        codes = _encode(f" {text} ")
        in_token = codes > 0
        edges = np.flatnonzero(in_token[1:] != in_token[:-1])
        transitions, lagged_codes = codes, codes
        for lag in range(1, order + 1):
            lagged_codes = np.concatenate(([0], lagged_codes[:-1])) * in_token
            transitions = transitions + lagged_codes * len(ALPHABET) ** lag
        positive_ratios = np.maximum(self.log_ratios.take(transitions), 0)
        upper_bounds = np.add.reduceat(positive_ratios, edges + 1, dtype=np.float64)[
            ::2
        ]
        return edges.reshape(-1, 2)[
            upper_bounds * _ROUNDING_TOLERANCE >= min_evidence
        ].tolist()


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute transition probabilities, smoothing each context towards the next lower order."""
    prior = (
        _transition_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / len(ALPHABET)
    )
    return (counts + PRIOR_WEIGHT * prior) / (
        counts.sum(axis=-1, keepdims=True) + PRIOR_WEIGHT
    )


def train_randomness_model(samples: DataFrame, order: int = 2) -> RandomnessModel:
    """Fit both models, with ``order`` characters of context, on ``value`` and ``is_random``.

    Rows with a null are ignored and duplicate rows are each counted. If either class is missing
    there is nothing to compare, and the model scores every string as 0.
    """
    value = F.regexp_replace("value", f"[^{ALPHABET}]", " ")
    padded = samples.where(
        F.col("is_random").isNotNull() & (F.length("value") > 0)
    ).select(
        F.col("is_random").cast("int"),
        F.concat(F.lit(" " * order), value).alias("value"),
    )
    transitions = F.regexp_extract_all("value", F.lit(f"(?=(.{{{order + 1}}}))"))
    count_table = padded.select("is_random", F.explode(transitions).alias("transition"))
    count_table = count_table.groupBy("is_random", "transition").count().toArrow()
    codes = _encode("".join(count_table["transition"].to_pylist())).reshape(
        -1, order + 1
    )
    counts = np.zeros((2, *[len(ALPHABET)] * (order + 1)))
    counts[(count_table["is_random"].to_numpy(), *codes.T)] = count_table[
        "count"
    ].to_numpy()
    ordinary_counts, random_counts = counts
    if not (ordinary_counts.any() and random_counts.any()):
        return RandomnessModel(np.zeros(ordinary_counts.shape, np.float32))
    ratios = _transition_probabilities(random_counts) / _transition_probabilities(
        ordinary_counts
    )
    return RandomnessModel(np.log2(ratios).clip(-MAX_BITS, MAX_BITS).astype(np.float32))


def build_labelled_samples(docs: DataFrame, sample_size: int = 200) -> DataFrame:
    """Generate synthetic training strings from about ``sample_size`` unlabelled documents.

    Ordinary samples join up to three corpus words in a common naming style. Random samples are
    digests in the encodings commonly used for keys.
    """
    word_pattern = r"(?<![A-Za-z0-9])[A-Za-z][a-z]*(?![A-Za-z0-9])"
    normalized = F.lower(
        F.array_join(F.regexp_extract_all("text", F.lit(word_pattern), 0), " ")
    )
    phrases = sample_rows(select_texts(docs), sample_size).select(
        F.explode(
            F.regexp_extract_all(normalized, F.lit(r"\w+(?: \w+){0,2}"), 0)
        ).alias("phrase")
    )
    phrase = F.col("phrase")
    phrase_hash = F.xxhash64("phrase")

    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    def build_sample(is_random: bool, *styles: Column) -> Column:
        value = F.elt(
            (F.pmod(phrase_hash, F.lit(len(styles))) + 1).cast("int"), *styles
        )
        return F.struct(value.alias("value"), F.lit(is_random).alias("is_random"))

    ordinary_sample = build_sample(
        False,
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        join_words(F.initcap(phrase), ""),
        join_words(F.upper(phrase), "_"),
        join_words(F.concat_ws(" ", phrase, F.pmod(phrase_hash, F.lit(2099))), "_"),
    )
    digest = F.md5(phrase)
    base64 = F.base64(F.unhex(digest)).substr(1, 21)
    base36 = F.conv(digest.substr(1, 15), 16, 36)
    url_safe = F.translate(base64, "+/", "-_")
    random_sample = build_sample(
        True, digest, F.upper(digest), base64, url_safe, base36, F.lower(base36)
    )
    return phrases.select(F.inline(F.array(ordinary_sample, random_sample)))


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield Span(kind, *match.span(), match.start(1))


def find_spans(text: str, model: RandomnessModel, min_evidence: float) -> list[Span]:
    """Return pattern matches and the random tokens no match covers, sorted by start, then kind."""
    spans = sorted(_find_pattern_spans(text), key=lambda span: span.start)
    starts = [span.start for span in spans]
    max_ends = list(accumulate((span.end for span in spans), max, initial=0))
    for start, end in model.random_tokens(text, min_evidence):
        is_covered = max_ends[bisect_right(starts, start)] >= end
        if not is_covered:
            spans.append(Span(RANDOM, start, end, start))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _apply_to_candidates(
    func: Callable[[str], object],
    result_type: str,
    model: RandomnessModel,
    min_evidence: float,
) -> Column:
    """Apply ``func`` to texts with a random token or a possible pattern match; others get null."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_text(text: str, has_match: bool) -> object:
        return (
            func(text)
            if has_match or any(model.random_tokens(text, min_evidence))
            else None
        )

    @F.arrow_udf(result_type)
    def scan(texts: pa.Array) -> pa.Array:
        match_mask = pc.match_substring_regex(texts, _ANY_SECRET_PATTERN).to_pylist()
        return pa.array(
            [process_text(text.as_py(), hit) for text, hit in zip(texts, match_mask)],
            arrow_type,
        )

    return scan(sanitized_text())


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_evidence: float = 20.0
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``Span`` structs, for each row.

    Matches of each pattern are leftmost and non-overlapping, and those whose secret is too short
    are dropped. A token that no match covers is added as kind ``random`` if it scores at least
    ``min_evidence`` bits. Spans with the same start follow the order of ``KINDS``. A null or
    empty text has no spans, and duplicate rows are scanned independently.
    """
    spans = _apply_to_candidates(
        lambda text: find_spans(text, model, min_evidence),
        SPANS_TYPE,
        model,
        min_evidence,
    )
    doc_id = F.col("doc_id").cast("long")
    return drop_null_ids(docs).select(
        doc_id, F.coalesce(spans, F.array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_evidence: float = 20.0,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlaps. Other texts and nulls are unchanged."""

    def redact(text: str) -> str | None:
        parts, offset = [], 0
        spans = find_spans(text, model, min_evidence)
        for start, end in sorted((span.secret_start, span.end) for span in spans):
            if start >= offset:
                parts += [text[offset:start], mask]
            offset = max(offset, end)
        return "".join([*parts, text[offset:]]) if spans else None

    redacted = _apply_to_candidates(redact, "string", model, min_evidence)
    return drop_null_ids(docs).withColumn("text", F.coalesce(redacted, "text"))
