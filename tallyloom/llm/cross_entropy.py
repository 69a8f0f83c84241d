"""Score documents by their cross-entropy difference under two n-gram models (Moore and Lewis, 2010).

One model is trained on the target documents and the other on all documents. Both use the same order, smoothing and
vocabulary, so their per-token losses are comparable. N-grams are never pruned and the models stay distributed: each
stripe of documents fetches counts only for the n-grams it contains.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyloom.llm.batches import WordBatch, chain_hash, sorted_distinct
from tallyloom.llm.frames import sanitize_text
from tallyloom.llm.stripes import Stripes

SCORES_SCHEMA = (
    "doc_id bigint, in_target boolean, n_tokens bigint, n_unknown bigint, "
    "target_entropy double, background_entropy double, score double"
)

# Sentinel hashes for the empty n-gram, out-of-vocabulary words and the document boundary.
NOTHING, UNKNOWN, EDGE = np.array(
    [0x243F6A8885A308D3, 0x93198A2E03707344, 0xE4093822299F31D0], np.uint64
)


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    min_documents: int = 3,
    prior: float = 1_000.0,
) -> DataFrame:
    """Score each ``doc_id, text`` row, returning ``SCORES_SCHEMA``. Lower scores are more similar to the target.

    ``target`` lists the ``doc_id`` of each in-domain document. Tokens are lowercased, whitespace-delimited words plus
    an end marker. The vocabulary contains words found in at least ``min_documents`` target documents; all other words
    map to a single unknown token. Each order is smoothed towards the next lower one, and unigrams towards their corpus
    frequency. The smoothing weight is ``prior`` pseudo-counts for the target model and is scaled by relative size for
    the background model, so neither benefits from its size. Entropies are in bits per token, and ``score`` is the
    target entropy minus the background entropy.

    The target model leaves out the document being scored, so target documents have no advantage. The background model
    leaves out only the current token, so repetitive texts and texts with duplicates in the corpus score worse.

    Null or blank texts have no tokens and null entropies. If the target has no words, all entropies are null. Rows
    with a duplicate id are scored separately but share target membership; rows with a null id are never in the target.
    Null, duplicate and unknown target ids are ignored, as are extra columns. Long texts are not truncated, and empty
    input returns no rows.
    """
    if order < 1 or prior <= 0:
        raise ValueError("the order and the prior must be positive")

    def count_doc_freqs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        batch = _DocumentBatch.of(rows)
        target_mask = batch.in_target[batch.owners]
        doc_word_pairs = sorted_distinct(
            batch.owners[target_mask].astype(np.int64) << 32 | batch.codes[target_mask]
        )
        return (
            batch.words,
            np.bincount(doc_word_pairs & 0xFFFFFFFF, minlength=len(batch.words))[
                :, None
            ],
        )

    def count_ngrams(
        rows: pa.Table, target_doc_freqs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        batch = _DocumentBatch.of(rows)
        ngrams = _NGrams.of(batch, target_doc_freqs >= min_documents, order)
        codes = ngrams.codes[:, batch.in_target[ngrams.owners]], ngrams.codes
        return ngrams.keys, np.column_stack(
            [np.bincount(part.ravel(), minlength=len(ngrams.keys)) for part in codes]
        )

    def score_stripe(
        rows: pa.Table, target_doc_freqs: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        batch = _DocumentBatch.of(rows)
        in_vocab = target_doc_freqs >= min_documents
        ngrams = _NGrams.of(batch, in_vocab, order)
        target_counts, corpus_counts = counts.reshape(-1, 2).T
        unigram_probs = corpus_counts[ngrams.codes[1]] / corpus_counts[ngrams.codes[0]]
        n_tokens = np.bincount(ngrams.owners, minlength=len(batch.ids))

        def compute_entropy(totals: np.ndarray, held_out: np.ndarray) -> np.ndarray:
            # The empty n-gram is counted once per token, so the maximum count is the model's total token count.
            scaled_prior = prior * totals.max(initial=1) / target_counts.max(initial=1)
            losses = ngrams.losses(totals, held_out, unigram_probs, scaled_prior)
            return np.bincount(ngrams.owners, losses, len(batch.ids)) / np.maximum(
                n_tokens, 1
            )

        target_entropy = compute_entropy(
            target_counts, ngrams.counts_within_text(batch.in_target)
        )
        background_entropy = compute_entropy(corpus_counts, np.ones_like(ngrams.codes))
        is_undefined = (n_tokens == 0) | ~target_counts.any()
        return pa.table(
            {
                "doc_id": batch.ids,
                "in_target": batch.in_target,
                "n_tokens": n_tokens,
                "n_unknown": np.bincount(
                    batch.owners[~in_vocab[batch.codes]], minlength=len(batch.ids)
                ),
                "target_entropy": pa.array(target_entropy, mask=is_undefined),
                "background_entropy": pa.array(background_entropy, mask=is_undefined),
                "score": pa.array(
                    target_entropy - background_entropy, mask=is_undefined
                ),
            }
        )

    doc_id = col("doc_id").cast("bigint")
    # Union the target ids in as null-text rows. They land in their documents' stripes, avoiding a join with the texts.
    markers = (
        target.select(doc_id)
        .dropna()
        .distinct()
        .withColumn("text", lit(None).cast("string"))
    )
    combined = docs.select(doc_id, sanitize_text(col("text")).alias("text")).union(
        markers
    )
    stripes = Stripes.of(combined, "doc_id", when(col("doc_id").isNull(), col("text")))
    vocabulary = stripes.totals(count_doc_freqs)
    return stripes.apply(
        score_stripe,
        SCORES_SCHEMA,
        vocabulary,
        stripes.totals(count_ngrams, vocabulary),
    )


class _DocumentBatch(NamedTuple):
    """The documents in one stripe, with their words flattened into a single sequence."""

    ids: pa.ChunkedArray
    in_target: np.ndarray
    lengths: np.ndarray
    words: np.ndarray  # sorted distinct word hashes
    codes: np.ndarray  # index into ``words`` for each word
    owners: np.ndarray  # document index for each word

    @classmethod
    def of(cls, rows: pa.Table) -> Self:
        docs = rows.filter(rows["text"].is_valid())
        markers = rows.filter(rows["text"].is_null())
        words = WordBatch.of(pc.utf8_lower(docs["text"].combine_chunks()))
        in_target = pc.is_in(
            docs["doc_id"], markers["doc_id"].combine_chunks()
        ).to_numpy()
        return cls(
            docs["doc_id"],
            in_target,
            words.lengths,
            *_factorize_hashes(words.hashes()),
            words.owners,
        )


class _NGrams(NamedTuple):
    """The n-grams of length 0 to ``order`` ending at each token. Documents are padded with ``EDGE`` at both ends."""

    keys: np.ndarray  # sorted distinct n-gram hashes
    codes: np.ndarray  # index into ``keys`` for each length and token
    owners: np.ndarray  # document index for each token
    is_first: np.ndarray

    @classmethod
    def of(cls, batch: _DocumentBatch, in_vocab: np.ndarray, order: int) -> Self:
        non_empty = np.flatnonzero(batch.lengths)
        ends = np.cumsum(batch.lengths[non_empty])
        tokens = np.insert(
            np.where(in_vocab, batch.words, UNKNOWN)[batch.codes], ends, EDGE
        )
        doc_indices = np.insert(batch.owners, ends, non_empty)
        is_first = np.diff(doc_indices, prepend=-1) != 0
        hashes = np.full((order + 1, len(tokens)), NOTHING)
        start_context = np.array([NOTHING])
        for length in range(1, order + 1):
            hashes[length] = chain_hash(
                np.where(is_first, start_context, np.roll(hashes[length - 1], 1)),
                tokens,
            )
            start_context = chain_hash(start_context, EDGE)
        keys, codes = _factorize_hashes(hashes.ravel())
        return cls(keys, codes.reshape(hashes.shape), doc_indices, is_first)

    def counts_within_text(self, doc_mask: np.ndarray) -> np.ndarray:
        """Count each n-gram within its own document, by length and token. Documents outside ``doc_mask`` get 0."""
        counts = np.zeros_like(self.codes)
        tokens = np.flatnonzero(doc_mask[self.owners])
        for length, codes in enumerate(self.codes[:, tokens]):
            groups = (
                pa.array(self.owners[tokens].astype(np.int64) << 32 | codes)
                .dictionary_encode()
                .indices.to_numpy()
            )
            counts[length, tokens] = np.bincount(groups)[groups]
        return counts

    def losses(
        self,
        totals: np.ndarray,
        held_out: np.ndarray,
        base_probs: np.ndarray,
        prior: float,
    ) -> np.ndarray:
        """Return each token's log loss in bits, using the per-key ``totals`` minus per-token ``held_out`` counts."""
        probability = base_probs
        context_counts = totals[self.codes[0]] - held_out[0]
        # Every document has one start and one end, so the end marker count is also the first token's context count.
        is_last = np.roll(self.is_first, -1)
        start_counts = totals[self.codes[1, is_last]] - held_out[1, is_last]
        for codes, held_out_counts in zip(self.codes[1:], held_out[1:]):
            counts = totals[codes] - held_out_counts
            probability = (counts + prior * probability) / (context_counts + prior)
            context_counts = np.roll(counts, 1)
            context_counts[self.is_first] = start_counts
        return -np.log2(probability)


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and each input hash's index into them."""
    encoded = pa.array(hashes).dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse.astype(np.int32)[encoded.indices.to_numpy()]
