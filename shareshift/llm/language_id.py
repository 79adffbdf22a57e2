"""Language identification with span-level labels for mixed-language text.

Each word's candidate languages are restricted to those that use its script, then scored by a naive
Bayes model over character n-grams. Viterbi decoding assigns a language to every word, with a penalty
for each language switch so that a single name or loanword does not start a new span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, struct, xxhash64

from shareshift.llm.documents import Batches, map_batches, sanitize_text
from shareshift.llm.scripts import MARK, NUM_SCRIPT_IDS, script_class
from shareshift.llm.spans import (
    HASH_MULTIPLIER,
    Spans,
    TextBuffer,
    to_list_array,
    decode_code_points,
    iter_blocks,
    is_continuation_byte,
    sizes_to_offsets,
    segment_sums,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
BUCKET_BITS = 17
NUM_BUCKETS = 2**BUCKET_BITS
MAX_NGRAM_LENGTH = 4
UNSEEN_MASS = 0.01
MIN_SCRIPT_SHARE = 0.02

# In nats. A single word cannot exceed the default switch penalty unless its script excludes a language.
MAX_WORD_EVIDENCE = 8.0
EXCLUSION_PENALTY = 1000.0

# Size budget for one scoring block: text bytes times number of languages.
BLOCK_CELLS = 6 * 2**20

RESULT_SCHEMA = "lang_pred string, score double, n_letters long, spans array<struct<start:long,end:long,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed character n-gram model. Uses about 0.5 MB per language, regardless of training set size."""

    languages: tuple[str, ...]
    gram_weights: (
        np.ndarray
    )  # shape (buckets + 1, languages); the last row is zero-weight padding for "no n-gram"
    candidates: np.ndarray  # boolean mask of shape (scripts, languages)


def fit_language_model(
    docs: DataFrame, sample_per_language: int | None = 20_000
) -> LanguageModel:
    """Train a model on the ``text`` of documents with a non-null ``lang``.

    Languages with more than ``sample_per_language`` documents are downsampled to about that many
    using deterministic hash-based sampling; ``None`` disables sampling. The model is empty if the
    labelled documents contain no letters. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    labelled_df = docs.select(
        "doc_id", sanitize_text(), col("lang").cast("string").alias("lang")
    ).dropna(subset="lang")
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    if doc_counts and sample_per_language is not None:
        doc_count = map_from_arrays(
            lit(list(doc_counts)), lit(list(doc_counts.values()))
        )[col("lang")]
        labelled_df = labelled_df.filter(
            pmod(xxhash64("doc_id", "text"), doc_count) < sample_per_language
        )

    partial_counts_df = map_batches(
        labelled_df.drop("doc_id"),
        _count_features,
        "lang string, feature long, n double",
    )
    totals = (
        partial_counts_df.groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    counts = np.zeros((NUM_BUCKETS + NUM_SCRIPT_IDS, len(languages)))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[totals["feature"].to_numpy(), language_indices] = totals["n"].to_numpy()

    ngram_counts = counts[:NUM_BUCKETS]
    script_counts = counts[NUM_BUCKETS:]
    probs = (1 - UNSEEN_MASS) * ngram_counts / ngram_counts.sum(
        axis=0
    ) + UNSEEN_MASS / NUM_BUCKETS
    # Each character appears in n-grams of every length, so average the log probabilities across lengths.
    weights = np.vstack(
        [np.log(probs) / MAX_NGRAM_LENGTH, np.zeros(len(languages))]
    ).astype(np.float32)
    return LanguageModel(
        tuple(languages),
        weights,
        script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns, ``lang_pred``, ``score``, ``n_letters`` and ``spans`` for each document.

    ``spans`` lists single-language ranges as end-exclusive code point offsets. ``lang_pred`` is the
    language whose spans contain the most letters, each weighted by its word's probability for that
    language; ``score`` is that weighted count divided by the total letter count. Ties are broken by
    language name. Letters in a script that none of the model's languages use have zero weight.

    Null, empty and letterless texts get ``und`` with score 0 and no spans, as do all texts if the
    model is empty. Predictions depend only on the text and require no shuffle.
    """
    input_df = docs.select(struct(*carry).alias("carried"), sanitize_text())
    identify_fn = partial(_identify_batches, model=model, penalty=switch_penalty)
    predictions_df = map_batches(
        input_df,
        identify_fn,
        f"{input_df.select('carried').schema.toDDL()}, {RESULT_SCHEMA}",
    )
    return predictions_df.select("carried.*", *predictions_df.columns[1:])


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep documents that contain letters and score at least ``min_score``, preserving all columns.

    An empty model produces no meaningful scores, so it only drops texts without letters.
    """
    predictions_df = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model, carry=["row"]
    )
    threshold = min_score if model.languages else 0.0
    return predictions_df.filter(
        (col("n_letters") > 0) & (col("score") >= threshold)
    ).select("row.*")


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximise the sum of ``scores[label, word]`` minus ``penalty`` per switch.

    ``offsets`` marks the text boundaries. Decoding is vectorised across texts, one word per step,
    so the words are first reordered by step, with the longest texts first.
    """
    lengths = np.diff(offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    word_steps = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    step_offsets = sizes_to_offsets(np.bincount(word_steps))
    slots = step_offsets[word_steps] + np.repeat(length_ranks, lengths)
    step_offsets = step_offsets.tolist()
    steps = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(step_offsets, step_offsets[1:], step_offsets[2:])
    ]

    forward = np.empty_like(scores, order="C")
    forward[:, slots] = scores
    for prev, curr in steps:
        prev_scores = forward[:, prev]
        forward[:, curr] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -penalty
        )

    labels = forward.argmax(axis=0)
    keep_label = forward >= forward.max(axis=0) - penalty
    slot_indices = np.arange(len(slots))
    for prev, curr in reversed(steps):
        np.copyto(
            labels[prev],
            labels[curr],
            where=keep_label[labels[curr], slot_indices[prev]],
        )
    return labels[slots]


@dataclass
class _Words:
    """Dictionary-encoded words of a block of texts, where a word is a run of letters in one script."""

    spans: Spans
    codes: np.ndarray  # each word's index into the three arrays below
    distinct: pa.Array
    scripts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> _Words:
        texts = TextBuffer.of(column)
        classes = texts.classes(script_class)
        spans = texts.runs(classes % MARK)
        if classes.max(initial=0) > MARK:
            has_letter = np.logical_or.reduceat(
                (classes > 0) & (classes < MARK), spans.starts
            )
            spans = Spans(texts, spans.starts[has_letter], spans.ends[has_letter])
        distinct, codes = spans.distinct()
        scripts = np.zeros(len(distinct), np.uint8)
        scripts[codes] = classes[spans.starts] % MARK
        return cls(spans, codes, distinct, scripts, pc.utf8_length(distinct).to_numpy())

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, yield the hash buckets of the distinct words' n-grams and each word's offset into them."""
        padded = pc.binary_join_element_wise(" ", pc.utf8_lower(self.distinct), " ", "")
        sizes = pc.utf8_length(padded).to_numpy()
        offsets = sizes_to_offsets(sizes)
        code_points = decode_code_points(TextBuffer.of(padded).data)
        remaining = np.repeat(offsets[1:], sizes) - np.arange(len(code_points))
        hashes = np.zeros(len(code_points), np.uint64)
        for shift in range(MAX_NGRAM_LENGTH):
            hashes = (hashes + np.roll(code_points, -shift)) * HASH_MULTIPLIER
            yield np.where(
                remaining > shift,
                (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64),
                NUM_BUCKETS,
            ), offsets


def _count_features(batches: Batches) -> Batches:
    counts = defaultdict(lambda: np.zeros(NUM_BUCKETS + NUM_SCRIPT_IDS))
    for block in iter_blocks(batches):
        for language in pc.unique(block["lang"]).to_pylist():
            words = _Words.of(block["text"].filter(pc.equal(block["lang"], language)))
            word_counts = np.bincount(words.codes)
            counts[language][NUM_BUCKETS:] += np.bincount(
                words.scripts, word_counts * words.lengths, NUM_SCRIPT_IDS
            )
            for buckets, offsets in words.grams():
                counts[language][:NUM_BUCKETS] += np.bincount(
                    buckets, np.repeat(word_counts, np.diff(offsets)), NUM_BUCKETS
                )[:NUM_BUCKETS]
    for language, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_ids)),
                "feature": feature_ids,
                "n": feature_counts[feature_ids],
            }
        )


def _identify_batches(
    batches: Batches, model: LanguageModel, penalty: float
) -> Batches:
    # A block needs one Viterbi step per word of its longest text, so sort to group long texts together.
    sorted_batches = (
        batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
        for batch in batches
    )
    for block in iter_blocks(
        sorted_batches, BLOCK_CELLS // max(len(model.languages), 4)
    ):
        words = _Words.of(block["text"])
        letter_counts = segment_sums(words.lengths[words.codes], words.spans.offsets)
        if model.languages and len(words.codes):
            scores, probs = _score_words(words, model)
            labels = viterbi_decode(
                scores.T.take(words.codes, axis=1), words.spans.offsets, penalty
            )
            weighted_lengths = (probs * words.lengths[:, None])[words.codes, labels]
            flat_indices = words.spans.rows * len(model.languages) + labels
            votes = np.bincount(
                flat_indices,
                weighted_lengths,
                len(letter_counts) * len(model.languages),
            ).reshape(len(letter_counts), -1)
            predictions = np.where(
                letter_counts > 0, votes.argmax(axis=1), len(model.languages)
            )
            score = np.minimum(votes.max(axis=1) / np.maximum(letter_counts, 1), 1.0)
        else:
            labels = np.zeros(0, np.int64)
            predictions = np.full(len(letter_counts), len(model.languages))
            score = np.zeros(len(letter_counts))
        label_names = pa.array([*model.languages, UNDETERMINED])
        yield pa.record_batch(
            {
                "carried": block["carried"],
                "lang_pred": label_names.take(predictions),
                "score": score,
                "n_letters": letter_counts,
                "spans": _build_language_spans(words.spans, labels, label_names),
            }
        )


def _score_words(words: _Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Return Viterbi emission scores and context-independent probabilities per distinct word and language."""
    log_likelihood = sum(
        np.add.reduceat(model.gram_weights.take(buckets, axis=0), offsets[:-1])
        for buckets, offsets in words.grams()
    )
    is_candidate = model.candidates[words.scripts]
    min_log_likelihood = log_likelihood.min(axis=1, keepdims=True)
    gap_to_best = (
        np.where(is_candidate, log_likelihood, min_log_likelihood).max(
            axis=1, keepdims=True
        )
        - log_likelihood
    )
    odds = np.exp(-np.where(is_candidate, gap_to_best, EXCLUSION_PENALTY))
    scores = -np.where(
        is_candidate, np.minimum(gap_to_best, MAX_WORD_EVIDENCE), EXCLUSION_PENALTY
    )
    return scores, odds / np.maximum(odds.sum(axis=1, keepdims=True), 1)


def _build_language_spans(
    words: Spans, labels: np.ndarray, label_names: pa.Array
) -> pa.ListArray:
    """Merge adjacent words with the same label into spans and convert byte offsets to code point offsets."""
    rows = words.rows[: len(labels)]
    first_words = np.flatnonzero(np.diff(rows * len(label_names) + labels, prepend=-1))
    last_words = np.append(first_words, len(labels))[1:] - 1
    continuation_offsets = np.flatnonzero(is_continuation_byte(words.texts.data))
    text_starts, starts, ends = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            words.texts.offsets[rows[first_words]],
            words.starts[first_words],
            words.ends[last_words],
        )
    )
    fields = [
        starts - text_starts,
        ends - text_starts,
        label_names.take(labels[first_words]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return to_list_array(np.searchsorted(first_words, words.offsets), spans)
