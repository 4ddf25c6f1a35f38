"""Document quality filtering by outlier detection per language and source, in pure Spark SQL.

Fixed thresholds suit only one kind of text: a symbol ratio that signals low quality in news is normal in code. Instead,
each language and source pair is its own reference group. A robust mean and covariance are fitted to the group's text
statistics, and documents with too large a Mahalanobis distance are rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.corpus import Corpus
from tidecast.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from tidecast.operators.skew import lookup_join
from tidecast.session import checkpoint_to_shared_folder

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_lines",
)
# Minimum ridge (added variance) per feature, for every group. The first two features have long tails that do not
# indicate low quality: the length of a very long text, and the mean word length of a short one.
_MIN_RIDGES = (1.0, 0.25, 0.0, 0.0, 0.0, 0.0)


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` in n-grams that occur more than once in the same text."""
    words, hashes, sorted_hashes, starts = map(
        F.col, ("words", "hashes", "ordered", "starts")
    )
    ngram_starts = F.when(
        F.size(words) >= REPEAT_WINDOW,
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
    )

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + k] for k in range(REPEAT_WINDOW)]

    def get_duplicate_starts(entries: Column) -> Column:
        """Return the start positions of entries with a duplicate key. ``entries`` must be sorted by key."""
        duplicates = F.filter(
            entries,
            lambda entry, i: entry["key"].isin(
                *(F.get(entries, i + k)["key"] for k in (-1, 1))
            ),
        )
        return duplicates["start"]

    keyed_by_hash = F.transform(
        hashes, lambda value, i: F.struct(value.alias("key"), i.alias("start"))
    )
    keyed_by_text = F.transform(
        "suspects",
        lambda i: F.struct(
            F.concat_ws(" ", *get_ngram(i)).alias("key"), i.alias("start")
        ),
    )
    newly_covered = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    derived_columns = {
        "hashes": F.transform(ngram_starts, lambda i: F.xxhash64(*get_ngram(i))),
        # Most texts have no repeated n-gram and skip the sort. Otherwise, only n-grams with equal hashes are built.
        "ordered": F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            F.sort_array(keyed_by_hash),
        ),
        "suspects": get_duplicate_starts(sorted_hashes),
        "compared": F.sort_array(keyed_by_text),
        "starts": F.sort_array(get_duplicate_starts(F.col("compared"))),
        "n_repeat_words": F.coalesce(
            F.aggregate(newly_covered, F.lit(0), lambda acc, n: acc + n), F.lit(0)
        ),
    }
    for name, column in derived_columns.items():
        df = df.withColumn(name, column)
    return df


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source`` and the ``STATISTICS`` of its full text (all 0 for NULL).

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` includes the first occurrence of a repeated n-gram.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized_df = docs.select(
        "doc_id",
        "lang",
        "source",
        F.array_remove(F.split(text, r"\s+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.concat_ws(
            "", F.regexp_extract_all(text, F.lit(rf"[\p{{Lu}}{SYMBOLS}]+"), 0)
        ).alias("marks"),
    )
    n_capitals = F.length(F.translate("marks", SYMBOLS, ""))
    count_columns = {
        "n_capitals": n_capitals,
        "n_symbols": F.length("marks") - n_capitals,
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    stats_df = _with_repeated_word_count(tokenized_df.withColumns(count_columns))
    return stats_df.select(
        "doc_id", "lang", "source", *(F.col(name).cast("bigint") for name in STATISTICS)
    )


def _scaled_features() -> list[Column]:
    """Return features that are roughly normal for clean text, in units of the smallest meaningful difference.

    The units matter only when a group has no variance of its own, for example when few of its texts contain a symbol.
    Ratios use the variance-stabilising arcsine square root transform. Their denominators are smoothed, so that a single
    address or acronym cannot make a short text an outlier.
    """

    def arcsine_ratio(count_col: str, total_col: str, smoothing: int) -> Column:
        return F.asin(F.sqrt(F.col(count_col) / (F.col(total_col) + smoothing)))

    features = [
        F.log1p("n_words") / 1.0,
        F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20)) / 0.05,
        arcsine_ratio("n_symbols", "word_chars", 200) / 0.025,
        arcsine_ratio("n_capitals", "word_chars", 200) / 0.035,
        arcsine_ratio("n_dup_lines", "n_lines", 4) / 0.12,
        arcsine_ratio("n_repeat_words", "n_words", 20) / 0.15,
    ]
    # Round to multiples of 1/256 so that floating-point sums do not depend on the order in which tasks aggregate.
    return [F.rint(feature * 256) / 256 for feature in features]


def _group_key(*columns: str) -> Column:
    """Hash ``columns`` into a null-safe group key."""
    return F.xxhash64(
        F.lit(len(columns)),
        *(part for name in columns for part in (F.isnull(name), name)),
    )


def _select_reference_groups(features_df: DataFrame, min_group: int) -> DataFrame:
    """Map each language and source ``pair`` to its most specific ``group`` with at least ``min_group`` documents."""
    pair_counts_df = checkpoint_to_shared_folder(
        features_df.groupBy("pair", "language").count()
    )
    language_counts_df = pair_counts_df.groupBy("language").agg(
        F.sum("count").alias("in_language")
    )
    corpus_count = pair_counts_df.select(F.sum("count")).first()[0] or 0

    def make_reference(level: str, group: Column) -> Column:
        return F.struct(F.lit(level).alias("yardstick"), group.alias("group"))

    reference = (
        F.when(F.col("count") >= min_group, make_reference("source", F.col("pair")))
        .when(
            F.col("in_language") >= min_group,
            make_reference("language", F.col("language")),
        )
        .when(F.lit(corpus_count >= min_group), make_reference("corpus", _group_key()))
    )
    return (
        pair_counts_df.join(language_counts_df, "language")
        .withColumn("chosen", reference)
        .select("pair", "chosen.*")
    )


def score_quality(
    docs: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    support: float = 0.75,
    false_alarm_rate: float = 1e-4,
    min_group: int = 50,
) -> DataFrame:
    """Return each row's ``doc_id``, ``STATISTICS``, ``base_failed``, Mahalanobis ``distance`` and ``kept`` flag.

    A text fails the base rules if it has fewer than ``min_words`` words (including NULL and empty texts), or if more
    than ``max_repeat_percent`` of its words are in repeated n-grams. It gets a NULL distance and is excluded from the
    fit. All other texts are used in the fit, and are kept unless the tail probability of their distance, assuming
    normally distributed features, is below ``false_alarm_rate``.

    A language and source pair with fewer than ``min_group`` passing texts falls back to its language, then to the
    corpus. If the corpus is also too small, only the base rules apply. NULL is treated as a regular language or source.
    ``yardstick`` records the reference used: 'source', 'language', 'corpus', or 'base_rules' if only those applied.
    Rows are scored individually, even with NULL or duplicate ids. Other columns are dropped; empty input gives empty
    output.
    """
    stats_df = text_statistics(
        Corpus.of(docs.select("doc_id", "text", "lang", "source")).rows
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    features = _scaled_features()
    derived_columns = {
        "base_failed": base_failed,
        "pair": _group_key("lang", "source"),
        "language": _group_key("lang"),
    }
    features_df = checkpoint_to_shared_folder(
        stats_df.withColumns({**derived_columns, "x": F.array(*features)}).drop(
            "lang", "source"
        )
    )

    passed_df = features_df.filter(~F.col("base_failed"))
    reference_groups_df = checkpoint_to_shared_folder(
        _select_reference_groups(passed_df, min_group)
    )
    members_df = passed_df.select(
        "doc_id",
        "x",
        F.explode(F.array("pair", "language", _group_key())).alias("group"),
    )
    members_df = lookup_join(
        members_df,
        reference_groups_df.select("group").distinct(),
        ["group"],
        ["doc_id"],
    )
    estimates_df = fit_mcd(
        members_df, len(features), support, least_ridges=_MIN_RIDGES
    ).drop("covariance")

    joined_df = lookup_join(
        features_df,
        reference_groups_df.join(estimates_df, "group"),
        ["pair"],
        ["doc_id"],
        "left",
    )
    distance = F.when(~F.col("base_failed"), F.sqrt(squared_distance(len(features))))
    is_inlier = F.col("distance") ** 2 <= chi_square_quantile(
        1 - false_alarm_rate, len(features)
    )
    is_kept = F.coalesce(is_inlier, ~F.col("base_failed")).alias("kept")
    reference_level = (
        F.when(F.isnull("distance"), "base_rules")
        .otherwise(F.col("yardstick"))
        .alias("yardstick")
    )
    scored_df = joined_df.withColumn("distance", distance)
    return scored_df.select(
        "doc_id", *STATISTICS, "base_failed", "distance", is_kept, reference_level
    )
