"""Toxicity scoring for documents, applied after text deobfuscation.

Abuse is usually a few words in otherwise ordinary text, so the classifier is a noisy-OR model: each occurrence of a
term (a word or a stem) is independent evidence, and other words cannot lower the score::

    raw_score = 1 - exp(-base - sum of weight * occurrences / length ** dilution)

The length normalisation exponent, ``dilution``, is also fitted, so the labels determine whether a passing mention in
a long text is toxic. Non-negative weights and an elastic-net penalty produce a sparse, interpretable lexicon. The
penalty also biases the raw score downwards, so Platt scaling calibrates it to a probability (Platt, 1999).

Every word or stem found in at least two toxic examples is a candidate. Term statistics stay in Spark: weights are
fitted on a working set, which is extended with the terms that would reduce the loss until no such terms remain.
"""

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.corpus import (
    Corpus,
    map_texts,
    materialize_to_storage,
    exclude_doc_ids,
)
from tidecast.llm.deobfuscation import CharacterModel, map_restored
from tidecast.llm.texts import Words, offsets_of
from tidecast.models.layers import sigmoid
from tidecast.session import create_local_dataframe

THRESHOLD = 0.7

_STEM_LENGTHS = (4, 5, 6, 7)
_LENGTH_NORM_EXPONENTS = (0.0, 0.5, 1.0)
# Added to each text's word count so that a single term does not dominate a very short text.
_LENGTH_SMOOTHING = 30
# Minimum relative loss reduction required to select a larger length normalisation exponent.
_MIN_GAIN = 0.1
# Maximum number of top-ranked terms added to the working set per round.
_CUES_PER_ROUND = 3000
# Also admit borderline terms whose gain-to-cost ratio exceeds this value, to reduce the number of rounds.
_NEAR_MIN_GAIN_RATIO = 0.5
# Feature values are summed as integer multiples of this value so that totals do not depend on task order.
_FEATURE_VALUE_QUANTUM = 2.0**-24


class Lexicon(NamedTuple):
    """Noisy-OR model parameters. ``cues`` maps terms to weights; stems end in "*"."""

    cues: dict[str, float]
    base: float
    dilution: float

    def evidence(self, words: Words) -> np.ndarray:
        """Return the bias plus the length-normalised sum of term weights for each text."""
        rows, term_ids, counts = _count_terms(
            words, pa.array(list(self.cues), pa.string())
        )
        total = np.bincount(
            rows,
            np.array(list(self.cues.values()))[term_ids] * counts,
            len(words.offsets) - 1,
        )
        return self.base + total / _smoothed_lengths(words) ** self.dilution

    def alarms(self, words: Words) -> np.ndarray:
        """Return the raw (uncalibrated) noisy-OR score for each text."""
        return -np.expm1(-self.evidence(words))


class ToxicityModel(NamedTuple):
    """The corpus character model, the fitted lexicon and the Platt scaling coefficients."""

    characters: CharacterModel
    lexicon: Lexicon
    slope: float
    intercept: float


def _counts_per_text(
    words: Words, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, term id, count) arrays, given one term id per word. Words with id -1 are skipped."""
    positions = np.flatnonzero(term_ids >= 0)
    rows = np.searchsorted(words.offsets, positions, side="right") - 1
    pairs, counts = np.unique(rows << 32 | term_ids[positions], return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts


def _count_terms(words: Words, terms: pa.Array) -> tuple[np.ndarray, ...]:
    """Count term occurrences per text, returning (text index, index into ``terms``, count) arrays."""
    prefix_length = min(_STEM_LENGTHS)
    prefixes = (
        pc.binary_slice(strings.cast(pa.binary()), 0, prefix_length)
        for strings in (words.values, terms)
    )
    has_prefix = pc.is_in(*prefixes).to_numpy(zero_copy_only=False)
    words = Words(
        words.values.filter(has_prefix), offsets_of(has_prefix)[words.offsets]
    )
    encoded = words.values.dictionary_encode()
    forms = [encoded.dictionary]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(encoded.dictionary, 0, length), "", "*"
        )
        forms.append(pc.if_else(pc.greater(pc.utf8_length(stems), length), stems, None))
    ids_by_form = (
        pc.index_in(form, terms).fill_null(-1).take(encoded.indices).to_numpy()
        for form in forms
    )
    return tuple(
        map(
            np.concatenate,
            zip(*(_counts_per_text(words, term_ids) for term_ids in ids_by_form)),
        )
    )


def _extract_examples(chunk: pa.RecordBatch, words: Words) -> list:
    return [words.joined(), chunk["toxic"]]


def _smoothed_lengths(words: Words) -> np.ndarray:
    return np.diff(words.offsets) + float(_LENGTH_SMOOTHING)


def _aggregate_word_stats(chunk: pa.RecordBatch, lexicons: Sequence[Lexicon]) -> list:
    """Return each word's document frequency and feature sum per exponent, weighted by any lexicons' non-toxic odds."""
    words = Words.of(chunk["text"])
    encoded = words.values.dictionary_encode()
    rows, word_ids, counts = _counts_per_text(words, encoded.indices.to_numpy())
    odds = [_non_toxic_odds(lexicon.evidence(words)) for lexicon in lexicons] or [
        1.0
    ] * len(_LENGTH_NORM_EXPONENTS)
    weights = (
        np.rint(
            text_odds / _smoothed_lengths(words) ** exponent / _FEATURE_VALUE_QUANTUM
        )
        for text_odds, exponent in zip(odds, _LENGTH_NORM_EXPONENTS)
    )
    return [
        encoded.dictionary,
        np.bincount(word_ids),
        *(np.bincount(word_ids, counts * w[rows]) for w in weights),
    ]


def _compute_term_stats(
    examples: DataFrame, lexicons: Sequence[Lexicon] = ()
) -> DataFrame:
    """Aggregate ``n_texts`` and ``strengths`` per term (``cue``). Stems are summed over all matching words."""
    feature_cols = [f"strength{i}" for i in range(len(_LENGTH_NORM_EXPONENTS))]
    schema = f"word string, n_texts bigint, {' double, '.join(feature_cols)} double"
    sums = [F.sum(name).alias(name) for name in ("n_texts", *feature_cols)]
    words = (
        map_texts(examples, partial(_aggregate_word_stats, lexicons=lexicons), schema)
        .groupBy("word")
        .agg(*sums)
    )
    stems = (
        F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
        for n in _STEM_LENGTHS
    )
    terms = (
        words.withColumn("cue", F.explode(F.array("word", *stems)))
        .dropna()
        .groupBy("cue")
        .agg(*sums)
    )
    return terms.select(
        "cue",
        "n_texts",
        F.array(*(F.col(name) * _FEATURE_VALUE_QUANTUM for name in feature_cols)).alias(
            "strengths"
        ),
    )


def _extract_candidate_terms(chunk: pa.RecordBatch, candidates: pa.Array) -> list:
    """Return each text's digest, smoothed length, and the ids and counts of the candidate terms it contains."""
    words = Words.of(chunk["text"])
    rows, term_ids, counts = _count_terms(words, candidates)
    order = np.argsort(rows)
    offsets = offsets_of(np.bincount(rows, minlength=chunk.num_rows))
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values[order].astype(np.int32))
        for values in (term_ids, counts)
    )
    return [chunk["digest"], _smoothed_lengths(words), *list_arrays]


def _non_toxic_odds(evidence: np.ndarray) -> np.ndarray:
    return 1 / np.expm1(np.clip(evidence, 1e-9, 50))


def _solve_term_weight(
    other_evidence: np.ndarray, features: np.ndarray, price: float, penalty: float
) -> float:
    """Solve for the weight at which a term's marginal gain on toxic examples equals its cost, other terms fixed."""
    weight = 0.0
    for _ in range(50):
        odds = _non_toxic_odds(other_evidence + weight * features)
        gain = features @ odds
        cost = price + penalty * (1 + weight)
        if gain <= cost * (1 + 1e-4):
            break
        # Newton step on log(gain / cost), which is convex, so the step never overshoots.
        weight += np.log(gain / cost) / (
            features**2 @ (odds * (1 + odds)) / gain + penalty / cost
        )
    return weight


def _fit_weights(
    examples: np.ndarray,
    term_ids: np.ndarray,
    features: np.ndarray,
    clean_sums: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Minimise the convex penalised log loss by coordinate descent, and return the weights and the loss.

    The first three arguments are the toxic examples' sparse feature matrix in COO format, sorted by term id. The loss
    on the clean examples is linear in the weights, with their feature sums, ``clean_sums``, as its coefficients.
    """
    weights = np.zeros(len(clean_sums))
    evidence = np.zeros(examples.max(initial=0) + 1)
    offsets = offsets_of(np.bincount(term_ids, minlength=len(clean_sums)))
    loss = np.inf
    while True:
        gains = np.bincount(
            term_ids, features * _non_toxic_odds(evidence)[examples], len(clean_sums)
        )
        for term_id in np.flatnonzero((weights > 0) | (gains > clean_sums + penalty)):
            term_slice = slice(offsets[term_id], offsets[term_id + 1])
            other_evidence = (
                evidence[examples[term_slice]] - weights[term_id] * features[term_slice]
            )
            weights[term_id] = _solve_term_weight(
                other_evidence, features[term_slice], clean_sums[term_id], penalty
            )
            evidence[examples[term_slice]] = (
                other_evidence + weights[term_id] * features[term_slice]
            )
        prev_loss = loss
        loss = np.log1p(_non_toxic_odds(evidence)).sum() + weights @ (
            clean_sums + penalty * (1 + weights / 2)
        )
        if not prev_loss - loss > 1e-4 * loss:
            return weights, loss


class _LexiconFit(NamedTuple):
    """A fitted ``lexicon``, its penalised ``loss``, and the effective L1 penalty on term weights (``toll``)."""

    lexicon: Lexicon
    loss: float
    toll: float


def _fit_working_set(
    toxic: DataFrame, working_set: dict[str, list[float]], n_clean: int, penalty: float
) -> list[_LexiconFit]:
    """Fit one lexicon per exponent. ``working_set`` maps each term to its feature sums over the clean examples."""
    terms = pa.array(list(working_set), pa.string())
    schema = "digest bigint, length double, cues array<int>, counts array<int>"
    term_counts = map_texts(
        toxic.withColumn("digest", F.xxhash64("text")),
        partial(_extract_candidate_terms, candidates=terms),
        schema,
    )
    table = term_counts.toArrow().sort_by("digest")
    entries = [
        pc.list_parent_indices(table["cues"]),
        pc.list_flatten(table["cues"]),
        pc.list_flatten(table["counts"]),
    ]
    rows, term_ids, counts = map(
        np.asarray, pa.table(entries, ["example", "cue", "n"]).sort_by("cue").columns
    )
    lengths = table["length"].to_numpy()
    n_toxic = len(table)

    fits = []
    for exponent, clean_sums in zip(
        _LENGTH_NORM_EXPONENTS,
        np.reshape(list(working_set.values()), (-1, len(_LENGTH_NORM_EXPONENTS))).T,
    ):
        # Rescale so that a median-length toxic text has the same features at every exponent, making losses comparable.
        scale = float(np.median(lengths) ** exponent) if n_toxic else 1.0
        # Fit the bias as an extra term that occurs once in every example.
        weights, loss = _fit_weights(
            np.append(rows, np.arange(n_toxic)),
            np.append(term_ids, np.full(n_toxic, len(terms))),
            np.append(scale * counts / lengths[rows] ** exponent, np.ones(n_toxic)),
            np.append(scale * clean_sums, n_clean),
            penalty,
        )
        term_weights = {
            term: scale * weight
            for term, weight in zip(working_set, weights.tolist())
            if weight > 0
        }
        fits.append(
            _LexiconFit(
                Lexicon(term_weights, float(weights[-1]), exponent),
                loss,
                penalty / scale,
            )
        )
    return fits


def _select_candidate_terms(
    toxic: DataFrame,
    clean_sums: DataFrame,
    fits: list[_LexiconFit],
    working_set: Iterable[str],
) -> dict[str, list]:
    """Return the next terms to add with their clean feature sums, or an empty dict if none would reduce any loss."""
    gain = F.col("gain")
    cost = F.col("price") + F.col("toll")
    existing = create_local_dataframe(
        toxic.sparkSession, [{"cue": term} for term in working_set], "cue string"
    )
    remaining = (
        _compute_term_stats(toxic, [fit.lexicon for fit in fits])
        .join(clean_sums, "cue")
        .join(existing, "cue", "left_anti")
    )
    array_cols = {
        "gain": F.col("strengths"),
        "price": F.col("prices"),
        "toll": F.lit([fit.toll for fit in fits]),
    }
    exploded = remaining.select(
        "cue", "prices", F.inline(F.arrays_zip(*array_cols.values())).alias(*array_cols)
    )
    candidates = exploded.filter(gain > _NEAR_MIN_GAIN_RATIO * cost).groupBy("cue")
    priority = F.max((gain - cost) * F.abs(F.log(gain / cost))).alias("promise")
    top_terms = (
        candidates.agg(F.first("prices"), priority)
        .orderBy(F.desc("promise"), "cue")
        .limit(_CUES_PER_ROUND)
        .collect()
    )
    return (
        {term: sums for term, sums, _ in top_terms}
        if top_terms and top_terms[0].promise > 0
        else {}
    )


def _fit_lexicon(examples: DataFrame, penalty: float) -> Lexicon:
    """Fit a lexicon over all candidate terms for each length normalisation exponent, and return the best one."""
    clean = examples.filter(F.col("toxic") == 0)
    toxic = materialize_to_storage(
        examples.filter(F.col("toxic") == 1).hint("rebalance")
    )
    clean_sums_col = F.coalesce(
        "strengths", F.lit([0.0] * len(_LENGTH_NORM_EXPONENTS))
    ).alias("prices")
    candidates = _compute_term_stats(toxic).filter(F.col("n_texts") >= 2).select("cue")
    clean_sums = materialize_to_storage(
        candidates.join(_compute_term_stats(clean), "cue", "left").select(
            "cue", clean_sums_col
        )
    )
    working_set, n_clean = {}, clean.count()
    fits = _fit_working_set(toxic, working_set, n_clean, penalty)
    while new_terms := _select_candidate_terms(toxic, clean_sums, fits, working_set):
        working_set |= new_terms
        fits = _fit_working_set(toxic, working_set, n_clean, penalty)
    return reduce(
        lambda best, fit: fit if fit.loss < best.loss * (1 - _MIN_GAIN) else best, fits
    ).lexicon


def _compute_raw_scores(chunk: pa.RecordBatch, lexicon: Lexicon) -> list:
    return [lexicon.alarms(Words.of(chunk["text"])), chunk["toxic"]]


def _calibrate(examples: DataFrame, lexicon: Lexicon) -> list[float]:
    """Fit the Platt scaling slope and intercept on the raw scores. Label smoothing keeps both finite."""
    table = map_texts(
        examples,
        partial(_compute_raw_scores, lexicon=lexicon),
        "alarm double, toxic int",
    ).toArrow()
    raw_scores, labels = (
        column.to_numpy() for column in table.sort_by("alarm").columns
    )
    # Append a synthetic clean example with a raw score of zero so that the fit is defined on empty input.
    inputs = np.column_stack([np.append(raw_scores, 0), np.ones(len(raw_scores) + 1)])
    labels = np.append(labels, 0)
    targets = np.abs(labels - 1 / (np.bincount(labels)[labels] + 2))
    coefficients = np.zeros(2)
    for _ in range(30):
        scores = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (scores * (1 - scores)) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - scores))
    return coefficients.tolist()


def _prepare_texts(docs: DataFrame) -> DataFrame:
    texts = Corpus.of(docs.select(docs["doc_id"].cast("bigint"), "text")).rows
    return texts.withColumn("text", F.make_valid_utf8("text"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, penalty: float = 0.5
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the lexicon on those with ``toxic`` set to 0 or 1 in ``labels``.

    Up to ``max_examples`` labelled documents are sampled by id hash and deduplicated, which bounds the data collected
    and broadcast. ``penalty`` must be positive; larger values give fewer terms and smaller weights.

    NULL labels and labels with no matching document are ignored, and conflicting labels resolve to toxic. If there
    are no toxic examples, the model flags no documents.
    """
    texts = _prepare_texts(docs)
    char_model = CharacterModel.fit(texts)
    valid_labels = labels.select("doc_id", labels["toxic"].cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = texts.join(
        F.broadcast(valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)),
        "doc_id",
    )
    examples = materialize_to_storage(
        map_restored(
            labelled, char_model, _extract_examples, "text string, toxic int"
        ).distinct()
    )
    lexicon = _fit_lexicon(examples, penalty)
    return ToxicityModel(char_model, lexicon, *_calibrate(examples, lexicon))


def _score_texts(
    chunk: pa.RecordBatch,
    words: Words,
    lexicon: Lexicon,
    slope: float,
    intercept: float,
    with_text: bool,
) -> list:
    scores = sigmoid(slope * lexicon.alarms(words) + intercept)
    return [chunk["doc_id"], scores, *([words.joined()] if with_text else [])]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, with_text: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` in [0, 1]. ``with_text`` adds the deobfuscated text as ``restored``.

    The score depends only on the text, which is never truncated. NULL or empty text gets the minimum score. Rows are
    scored independently, even with NULL or duplicate ids. Other columns are dropped; empty input gives empty output.
    """
    char_model, lexicon, slope, intercept = model
    score_fn = partial(
        _score_texts,
        lexicon=lexicon,
        slope=slope,
        intercept=intercept,
        with_text=with_text,
    )
    schema = "doc_id bigint, score double" + (", restored string" if with_text else "")
    return map_restored(_prepare_texts(docs), char_model, score_fn, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop documents scoring at or above ``threshold`` and any rows that share their ids. All columns are kept."""
    return exclude_doc_ids(
        docs, score_toxicity(docs, model).filter(F.col("score") >= threshold)
    )
