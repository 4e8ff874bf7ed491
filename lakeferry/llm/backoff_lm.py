"""Score documents with an n-gram language model using stupid backoff (Brants et al., 2007).

The model is a hash-partitioned table of n-gram counts that is never collected to the driver. Each
text is exploded into its n-grams of all orders, the n-grams are joined to the table, and the
per-word scores are summed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.arrays import EncodedWords, dense_ranks
from lakeferry.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, Columns, CountTable

SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unknown long, log_score double"
)


def _words(block: Block) -> EncodedWords:
    return EncodedWords.split(pc.utf8_lower(block.texts))


def _hash_ngrams(words: EncodedWords, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes and a mask, indexed by n and end word, of which n-grams exist.

    The empty n-gram ends at every word, so its count is the number of words in the corpus.
    """
    ngram_mask = words.positions() + 1 >= np.arange(order + 1)[:, None]
    hashes = np.stack(
        [np.zeros(len(words.owners), np.uint64), *words.ngram_hashes(order)]
    )
    return hashes[ngram_mask], ngram_mask


def _count_within_document(key_indices: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Count the occurrences of each n-gram within its own document."""
    counts = np.ones(len(key_indices), np.int64)
    is_repeated = np.bincount(key_indices)[key_indices] > 1
    pair_ids = dense_ranks(
        text_ids[is_repeated] * len(key_indices) + key_indices[is_repeated]
    )
    counts[is_repeated] = np.bincount(pair_ids)[pair_ids]
    return counts


def _score_words(
    counts: np.ndarray, max_order: np.ndarray, backoff: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log score and matched order, given the counts of n-grams ending at it."""
    matched_order = np.cumprod(counts[1:] > 0, axis=0, dtype=np.int8).sum(axis=0)
    word_index = np.arange(len(matched_order))
    count = np.where(matched_order > 0, counts[matched_order, word_index], 1)
    total = np.where(
        matched_order > 1, counts[matched_order - 1, word_index - 1], counts[0]
    )
    n_steps = max_order - np.maximum(matched_order, 1)
    return (
        np.log10(count / np.maximum(total, count)) + n_steps * np.log10(backoff),
        matched_order,
    )


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``SCORES_SCHEMA`` columns and per-word ``perplexity`` for each row of ``docs``.

    Texts are lowercased and split on whitespace. A word's score is the count of the longest known
    n-gram ending at it, divided by the count of that n-gram's context and multiplied by ``backoff``
    once for each longer n-gram available in the text. Out-of-vocabulary words get a count of one.
    ``log_score`` is the sum of the base-10 logarithms of the word scores.

    Counts come from all of ``corpus``. If it is omitted, each row is scored against all other rows
    of ``docs`` (leave-one-out), so a text cannot inflate its own score. Duplicate rows and copied
    texts therefore score very well. A null or empty text has a ``log_score`` of 0 and a null
    perplexity.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive and backoff must lie in (0, 1]")
    leave_one_out = corpus is None
    doc_blocks = BlockedCorpus.of(docs, block_bytes)
    corpus_blocks = (
        doc_blocks if leave_one_out else BlockedCorpus.of(corpus, block_bytes)
    )
    count_table = CountTable(max(doc_blocks.count, corpus_blocks.count))

    def hash_block_ngrams(block: Block) -> np.ndarray:
        return _hash_ngrams(_words(block), order)[0]

    def score_block(block: Block, joined: pa.Table) -> Columns:
        words = _words(block)
        hashes, ngram_mask = _hash_ngrams(words, order)
        key_indices, corpus_counts = count_table.read(hashes, joined)
        if leave_one_out:
            text_ids = np.broadcast_to(words.owners, ngram_mask.shape)[ngram_mask]
            corpus_counts -= _count_within_document(key_indices, text_ids)
        counts = np.zeros(ngram_mask.shape, np.int64)
        counts[ngram_mask] = corpus_counts
        max_order = ngram_mask.sum(axis=0) - 1
        word_scores, matched_order = _score_words(counts, max_order, backoff)
        n_texts = len(block.doc_ids)
        n_backed_off, n_unknown = (
            np.bincount(words.owners[mask], minlength=n_texts)
            for mask in (matched_order < max_order, matched_order == 0)
        )
        log_scores = np.bincount(words.owners, word_scores, n_texts).astype(float)
        return block.doc_ids, words.counts, n_backed_off, n_unknown, log_scores

    partial_counts = count_table.partial_counts(doc_blocks, hash_block_ngrams)
    if not leave_one_out:
        corpus_partials = count_table.partial_counts(
            corpus_blocks, hash_block_ngrams
        ).drop("block")
        partial_counts = partial_counts.drop("counts").unionByName(
            corpus_partials, True
        )
    scores = doc_blocks.map_with(
        count_table.join(partial_counts), score_block, SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log_score", "n_words"))
    )
