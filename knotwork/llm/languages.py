"""Language identification by Bayesian fusion of four signals.

A language's posterior is proportional to the product of a host prior and the likelihoods of the text, the
language declared in the markup, and the top-level domain (TLD). The prior is estimated from the host's other
pages and smoothed hierarchically towards the domain and then the whole corpus. A long text therefore overrides
an incorrect declaration, while a very short one relies on the other signals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.documents import optimiser_barrier
from knotwork.llm.corpus import (
    deduplicate_by_id,
    materialise,
    materialise_with_metrics,
    with_findings,
)
from knotwork.llm.tasks import map_blocks
from knotwork.llm.trigrams import UNKNOWN_LANGUAGE, TrigramModel

MIN_CONFIDENCE = 0.65

# Likelihood ratios for the language indicated by a declaration or a TLD, relative to any other language.
_DECLARED_ODDS, _SUFFIX_ODDS = 30.0, 8.0
# Pseudocount, in pages, given to the parent level when smoothing a host or domain prior.
_SMOOTHING = 10.0

# Country-code TLDs, grouped by their dominant language.
_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# The registrable domain: the last two labels of a host, or three for suffixes such as "co.uk".
_DOMAIN = r"(?:[^.]+\.)?(?:(?:ac|co|com|edu|gov|net|org)\.(?=[a-z]{2}$))?[^.]*$"


def _score_texts(texts: DataFrame, model: TrigramModel) -> DataFrame:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Iterator[list]:
        scores, n_trigrams = broadcast_model.value.log_likelihoods(
            batch["text"].to_pylist()
        )
        score_arrays = pa.FixedSizeListArray.from_arrays(
            scores.ravel(), scores.shape[1]
        )
        yield [
            batch["id"],
            batch["host"],
            batch["declared"],
            n_trigrams > 0,
            score_arrays,
        ]

    df = texts.select(
        F.col("id").cast("long"),
        F.regexp_extract(F.lower(F.coalesce("address", F.lit(""))), _HOST, 1).alias(
            "host"
        ),
        F.regexp_extract(F.lower("declared"), "[a-z]+", 0).alias("declared"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    return map_blocks(
        df,
        score_batch,
        "id long, host string, declared string, has_letters boolean, scores array<double>",
    )


def _with_softmax(df: DataFrame, log_weights: Column, output_col: str) -> DataFrame:
    """Add the softmax of `log_weights` as an array column of probabilities."""
    df = df.withColumn(output_col, optimiser_barrier(log_weights))
    df = df.withColumn("scale", F.array_max(output_col))
    df = df.withColumn(
        output_col,
        F.transform(output_col, lambda weight: F.exp(weight - F.col("scale"))),
    )
    df = df.withColumn(
        "scale",
        F.aggregate(output_col, F.lit(0.0), lambda total, weight: total + weight),
    )
    return df.withColumn(
        output_col, F.transform(output_col, lambda weight: weight / F.col("scale"))
    ).drop("scale")


def _score_pages(texts: DataFrame, model: TrigramModel) -> DataFrame:
    """Compute the combined text, declaration and TLD log-likelihoods (`scores`) and their softmax (`own`)."""
    pairs = [
        item
        for language, tlds in _SUFFIXES.items()
        for tld in tlds.split()
        for item in (tld, language)
    ]
    tld_language = F.try_element_at(
        F.create_map(*map(F.lit, pairs)), F.regexp_extract("host", r"\.([a-z]+)$", 1)
    )

    def combine_signals(score: Column, language: Column) -> Column:
        declared_odds = F.when(F.col("declared") == language, _DECLARED_ODDS).otherwise(
            1.0
        )
        return score + F.log(
            declared_odds
            * F.when(F.col("by_suffix") == language, _SUFFIX_ODDS).otherwise(1.0)
        )

    df = _score_texts(texts, model).withColumn(
        "by_suffix", optimiser_barrier(tld_language)
    )
    df = df.withColumn(
        "scores",
        F.zip_with(
            "scores", F.lit([*model.languages, UNKNOWN_LANGUAGE]), combine_signals
        ),
    )
    df = df.withColumn("domain", F.regexp_extract("host", _DOMAIN, 0)).drop(
        "declared", "by_suffix"
    )
    return _with_softmax(df, F.col("scores"), "own")


def _smoothed_prior(counts: Column, n_pages: Column, parent_prior: Column) -> Column:
    return F.zip_with(
        counts,
        parent_prior,
        lambda n, prob: (n + _SMOOTHING * prob) / (n_pages + _SMOOTHING),
    )


def _subtract_counts(total_col: str, subset_col: str) -> Column:
    return F.zip_with(
        total_col,
        subset_col,
        lambda total, subset: F.greatest(total - subset, F.lit(0.0)),
    )


def identify_languages(
    texts: DataFrame, model: TrigramModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Identify the language of each row, given `id`, `text`, `address` (a URL or hostname) and `declared`.

    Returns `id`, `language`, `confidence` (the posterior) and `accepted`. Text that is null, has no letters, or
    fits random bytes better than any known language is labelled "und" and rejected. Predictions below
    `min_confidence` are also rejected. Ties go to the language that is more frequent in the training data. Null
    declarations are ignored, and rows without an address are grouped as one host. Each row gets its own
    prediction, so null and duplicate ids pass through. Other columns are ignored, and empty input produces no rows.
    """
    classes = [*model.languages, UNKNOWN_LANGUAGE]
    counts = F.array(
        *(
            F.coalesce(F.sum(F.col("own")[index]), F.lit(0.0))
            for index in range(len(classes))
        )
    )
    df, metrics = materialise_with_metrics(_score_pages(texts, model), counts=counts)
    pages = df
    for level in ("domain", "host"):
        totals = pages.groupBy(level).agg(
            counts.alias(f"{level}_counts"), F.count("*").alias(f"{level}_pages")
        )
        df = df.join(materialise(totals), level)

    # Each level excludes the one below it, so no page reinforces its own prediction or is counted twice.
    corpus_prior = F.lit(
        [
            (count + 1) / (sum(metrics["counts"]) + len(classes))
            for count in metrics["counts"]
        ]
    )
    domain_prior = _smoothed_prior(
        _subtract_counts("domain_counts", "host_counts"),
        F.expr("domain_pages - host_pages"),
        corpus_prior,
    )
    host_prior = _smoothed_prior(
        _subtract_counts("host_counts", "own"), F.expr("host_pages - 1"), domain_prior
    )
    df = _with_softmax(
        df,
        F.zip_with("scores", host_prior, lambda score, prob: score + F.log(prob)),
        "posterior",
    )

    top_language = F.element_at(
        F.lit(classes),
        F.array_position("posterior", F.array_max("posterior")).cast("int"),
    )
    return df.select(
        "id",
        F.when(F.col("has_letters"), top_language)
        .otherwise(UNKNOWN_LANGUAGE)
        .alias("language"),
        F.when(F.col("has_letters"), F.round(F.array_max("posterior"), 6))
        .otherwise(1.0)
        .alias("confidence"),
    ).withColumn(
        "accepted",
        (F.col("language") != UNKNOWN_LANGUAGE)
        & (F.col("confidence") >= min_confidence),
    )


def document_evidence(documents: DataFrame) -> DataFrame:
    """Prepare documents for `identify_languages`, using `source` as the host and ignoring the `lang` label."""
    return deduplicate_by_id(documents).selectExpr(
        "doc_id AS id", "text", "source AS address", "string(NULL) AS declared"
    )


def keep_languages(
    documents: DataFrame,
    model: TrigramModel,
    languages: Sequence[str] = (),
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Filter to documents with an accepted prediction in `languages` (by default, any known language).

    All columns are preserved, and `lang` is set to the detected language. Null and duplicate ids are handled by
    `corpus.deduplicate_by_id`.
    """
    predictions = identify_languages(
        document_evidence(documents), model, min_confidence
    )
    accepted = predictions.filter(
        F.col("accepted") & F.col("language").isin(*languages or model.languages)
    )
    joined, findings_col = with_findings(
        documents, accepted.selectExpr("id AS doc_id", "language")
    )
    return (
        joined.filter(F.col(findings_col).isNotNull())
        .withColumn("lang", F.col(findings_col)["language"])
        .drop(findings_col)
    )
