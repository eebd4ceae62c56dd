"""Information-theoretic sanitisation of personal data (after Sánchez and Batet 2016), in DataFrame functions only.

Masking an identifier is not enough if it can be inferred from the surrounding words. Every identifier in the corpus
is a protected entity c with information content -log p(c). Its pointwise mutual information (PMI) with a term t is
log(p(c, t) / (p(c) p(t))). The term's *disclosure* is the PMI divided by the information content: 0 if they are
independent, and near 1 if the term never occurs without the entity. Probabilities are fractions of all documents,
including duplicates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import total
from tillroll.llm.documents import to_keyed_rows, spread, unpack_rows_with_text
from tillroll.llm.identifiers import (
    BASE_KINDS,
    IdentifierKind,
    find_identifier_spans,
    match_to_span,
    may_contain_identifier,
    empty_spans,
)
from tillroll.llm.spans import bind_once, find_match_spans, cumulative_coverage, replace
from tillroll.operators.joins import join_lookup, join_materialized_lookup
from tillroll.sizing import fits_hash_join, get_target_parallelism
from tillroll.storage.scratch import materialize

TERM_KIND = "term"
TERM_PATTERN = r"[\p{L}\p{M}]++|\p{N}++"
# Approximate number of terms, and of entities, that one task compares for a single text.
TILE_SIDE = 1024
# Upper bound on the number of most frequent forms whose counts are broadcast, regardless of corpus size.
MAX_COMMON_FORMS = 2**18


@dataclass(frozen=True)
class RedactionPolicy:
    """Identifier kinds to protect, and disclosure thresholds for terms in a document that contains the entity.

    A term whose disclosure reaches `generalise_at` is truncated to its first `stem_length` characters plus an
    asterisk. It is fully redacted instead if its disclosure reaches `remove_at`, if it is no longer than
    `stem_length`, or if the stem still discloses too much.

    A single co-occurrence may be chance, so counts are smoothed as if the term also appeared in `prior_docs` extra
    documents that contain the entity at its base rate. The prior has less effect as co-occurrences increase.
    """

    kinds: Sequence[IdentifierKind] = BASE_KINDS
    generalise_at: float = 0.8
    remove_at: float = 0.95
    stem_length: int = 3
    prior_docs: float = 1.0


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each row's `doc_id` and the `spans` of its identifiers and the terms that disclose them, sorted by start.

    A span has a `kind`, `start`, `end`, `value` and `replacement`. Texts without identifiers, including null and empty
    ones, have no spans. Long texts are not truncated. Ties on start follow the order of the policy's kinds. Every row
    is reported regardless of its `doc_id`, empty input returns no rows, and other columns are ignored.
    """
    return _with_spans(docs.select("doc_id", "text"), policy).select(
        "row.doc_id", "spans"
    )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact every span from `find_personal_data`. Keeps all rows and columns, updating `n_chars` for changed texts."""
    return unpack_rows_with_text(
        _with_spans(docs, policy).withColumn(
            "text", replace(F.col("row.text"), F.col("spans"))
        )
    )


def _with_spans(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each `row` with its `spans`. Only the few texts that may contain an identifier are joined."""
    text = F.col("row.text")
    rows = to_keyed_rows(docs).select("row")
    candidate_rows = rows.filter(may_contain_identifier(text, policy.kinds)).withColumn(
        "text_id", F.unhex(F.md5(text))
    )
    distinct_texts = candidate_rows.groupBy("text_id").agg(
        F.first(text).alias("text"), F.count("*").alias("row_count")
    )
    annotated_texts = materialize(
        distinct_texts.withColumn(
            "spans", find_identifier_spans(F.col("text"), policy.kinds)
        )
    )

    terms = _find_disclosing_spans(docs, annotated_texts, policy)
    all_spans = F.sort_array(F.concat("spans", F.coalesce("terms", empty_spans())))
    spans_by_text = annotated_texts.join(terms, "text_id", "left").select(
        "text_id", all_spans.alias("spans")
    )
    annotated_rows = join_lookup(
        candidate_rows, spans_by_text, ["text_id"], "inner", key_sizes=annotated_texts
    ).drop("text_id")
    return annotated_rows.unionByName(
        rows.filter(~may_contain_identifier(text, policy.kinds)).withColumn(
            "spans", empty_spans()
        )
    )


def _find_disclosing_spans(
    docs: DataFrame, annotated_texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return, per `text_id`, the spans of the `terms` that disclose one of the text's entities."""
    mentions = materialize(_get_entity_mentions(annotated_texts))
    n_docs = docs.count()
    frequencies = materialize(_compute_doc_frequencies(docs, policy))
    common_forms = _get_most_common_forms(frequencies)

    # The build side is one number per text, and a hash join avoids sorting the texts themselves.
    limits = materialize(_compute_frequency_limits(mentions, n_docs, policy))
    texts_with_limits = annotated_texts.join(
        limits.hint("shuffle_hash" if fits_hash_join(limits) else "merge"), "text_id"
    )
    terms = texts_with_limits.select(
        "text_id",
        "max_form_docs",
        F.explode(_terms_outside_spans(len(policy.kinds))).alias("span"),
    )
    hashes = _hash_term_forms(F.col("span.value"), policy)
    # A stem occurs wherever its term does, so if a term is too common, its stem is too.
    terms = materialize(
        _drop_common_forms(
            terms.withColumns({"form": hashes[0], "stem": hashes[1]}), common_forms
        )
    )

    # Most terms are too common to disclose an entity even at maximum co-occurrence. Prune them before materializing.
    forms = _get_candidate_forms(terms, frequencies, common_forms)
    cooccurrences = materialize(
        _join_cooccurrences(forms, mentions).filter(_could_disclose(n_docs, policy))
    )

    risky_pairs = materialize(_find_risky_pairs(cooccurrences, n_docs, policy))
    risks = join_materialized_lookup(
        cooccurrences,
        risky_pairs.drop("row_count"),
        ["entity", "form"],
        "inner",
        key_sizes=risky_pairs,
    )
    risks = risks.groupBy("text_id", "form").agg(
        F.max("disclosure").alias("disclosure")
    )
    stem_risks = risks.select(
        "text_id",
        F.col("form").alias("stem"),
        F.col("disclosure").alias("stem_disclosure"),
    )
    terms = terms.join(risks, ["text_id", "form"]).join(
        stem_risks, ["text_id", "stem"], "left"
    )

    value = F.col("span.value")
    has_safe_stem = (F.length(value) > policy.stem_length) & F.isnull("stem_disclosure")
    generalised = F.when(
        has_safe_stem & (F.col("disclosure") < policy.remove_at), _stem(value, policy)
    )
    span = F.col("span").withField(
        "replacement", F.coalesce(generalised, "span.replacement")
    )
    return terms.groupBy("text_id").agg(F.collect_list(span).alias("terms"))


def _get_entity_mentions(annotated_texts: DataFrame) -> DataFrame:
    """Return one row per `entity` and text, with the text's `copies` and the document frequency `entity_docs`.

    Entities that occur in exactly the same texts have the same statistics, so only one representative is kept. The
    terms of a widely duplicated mailing list are therefore paired with one entity instead of with every address.
    """
    entities = F.array_distinct(
        F.transform("spans", lambda span: F.xxhash64(span["kind"], span["value"]))
    )
    mentions = annotated_texts.select(
        "text_id",
        F.col("row_count").alias("copies"),
        F.explode(entities).alias("entity"),
    )
    aggregates = F.count("*").alias("row_count"), F.sum("copies").alias("entity_docs")
    entity_stats = mentions.groupBy("entity").agg(
        F.bit_xor(F.xxhash64("text_id")).alias("texts"), *aggregates
    )
    representatives = materialize(
        entity_stats.groupBy("texts", "row_count", "entity_docs").agg(
            F.min("entity").alias("entity")
        )
    )
    return join_materialized_lookup(
        mentions,
        representatives.select("entity", "entity_docs"),
        ["entity"],
        "inner",
        key_sizes=representatives,
    )


def _compute_doc_frequencies(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the document frequency, `form_docs`, of each `form` (hashed term or stem) in the corpus."""
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0))
    forms = F.flatten(
        F.transform(
            F.transform(words, lambda word: F.lower(word)),
            lambda word: _hash_term_forms(word, policy),
        )
    )
    doc_forms = spread(docs.select("doc_id", "text")).select(
        F.explode(F.array_distinct(forms)).alias("form")
    )
    return doc_forms.groupBy("form").agg(F.count("*").alias("form_docs"))


def _get_most_common_forms(frequencies: DataFrame) -> DataFrame:
    """Return the most frequent forms, using a threshold that guarantees fewer than `MAX_COMMON_FORMS` rows."""
    return frequencies.filter(
        F.col("form_docs")
        > frequencies.agg(total("form_docs")).first()[0] // MAX_COMMON_FORMS
    )


def _compute_frequency_limits(
    mentions: DataFrame, n_docs: int, policy: RedactionPolicy
) -> DataFrame:
    """Return, per `text_id`, the `max_form_docs` above which a form cannot disclose any of the text's entities.

    A form discloses too much once p(c | t) reaches p(c) ** (1 - generalise_at). Co-occurrences cannot exceed the
    entity's document frequency, which bounds that of the form. The text's most frequent entity sets the highest limit.
    """
    max_entity_prob = F.max("entity_docs") / n_docs
    limit = F.ceil(
        (n_docs + policy.prior_docs) * max_entity_prob**policy.generalise_at
        - policy.prior_docs
    )
    return mentions.groupBy("text_id").agg(limit.alias("max_form_docs"))


def _drop_common_forms(df: DataFrame, common_forms: DataFrame) -> DataFrame:
    """Drop rows whose `form` is in `common_forms` with a frequency above `max_form_docs`, without a shuffle."""
    with_frequencies = df.join(F.broadcast(common_forms), "form", "left")
    return with_frequencies.filter(
        "form_docs IS NULL OR form_docs <= max_form_docs"
    ).select(df.columns)


def _get_candidate_forms(
    terms: DataFrame, frequencies: DataFrame, common_forms: DataFrame
) -> DataFrame:
    """Materialize one row per `form` and text in which it could disclose an entity, with its `form_docs`."""
    text_forms = terms.select(
        "text_id", "max_form_docs", F.explode(F.array("form", "stem")).alias("form")
    )
    text_forms = materialize(_drop_common_forms(text_forms, common_forms).distinct())
    form_counts = materialize(
        text_forms.groupBy("form")
        .agg(F.count("*").alias("row_count"))
        .join(frequencies, "form")
    )
    candidates = join_materialized_lookup(
        text_forms,
        form_counts.drop("row_count"),
        ["form"],
        "inner",
        key_sizes=form_counts,
    )
    return materialize(
        candidates.filter("form_docs <= max_form_docs").drop("max_form_docs")
    )


def _join_cooccurrences(forms: DataFrame, mentions: DataFrame) -> DataFrame:
    """Join forms to entities in the same text. Texts with many pairs are tiled across tasks to limit skew."""

    def count_buckets(df: DataFrame, key_col: str) -> DataFrame:
        return df.groupBy("text_id").agg(
            F.ceil(F.count("*") / TILE_SIDE).alias(f"{key_col}_strips")
        )

    def replicate_to_tiles(df: DataFrame, key_col: str, other_col: str) -> DataFrame:
        bucket = F.pmod(key_col, f"{key_col}_strips").alias(f"{key_col}_strip")
        other_buckets = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_col}_strips") - 1)
        ).alias(f"{other_col}_strip")
        replicated = df.join(bucket_counts, "text_id").select(
            *df.columns, bucket, other_buckets
        )
        return replicated.repartition(
            get_target_parallelism(df.sparkSession), *join_keys
        )

    bucket_counts = count_buckets(forms, "form").join(
        count_buckets(mentions, "entity"), "text_id"
    )
    join_keys = ["text_id", "form_strip", "entity_strip"]
    return (
        replicate_to_tiles(forms, "form", "entity")
        .join(replicate_to_tiles(mentions, "entity", "form"), join_keys)
        .drop(*join_keys[1:])
    )


def _find_risky_pairs(
    cooccurrences: DataFrame, n_docs: int, policy: RedactionPolicy
) -> DataFrame:
    """Return `entity` and `form` pairs whose `disclosure` reaches the threshold. `row_count` counts shared texts."""
    aggregates = F.count("*").alias("row_count"), _disclosure_score(
        F.sum("copies"), n_docs, policy
    ).alias("disclosure")
    scored_pairs = cooccurrences.groupBy(
        "entity", "entity_docs", "form", "form_docs"
    ).agg(*aggregates)
    return scored_pairs.filter(F.col("disclosure") >= policy.generalise_at).drop(
        "entity_docs", "form_docs"
    )


def _could_disclose(n_docs: int, policy: RedactionPolicy) -> Column:
    """Check whether a form and entity would reach the disclosure threshold at their maximum possible co-occurrence."""
    return (
        _disclosure_score(F.least("entity_docs", "form_docs"), n_docs, policy)
        >= policy.generalise_at
    )


def _disclosure_score(
    n_shared_docs: Column, n_docs: int, policy: RedactionPolicy
) -> Column:
    """Return the fraction of an entity's information content a form reveals, or null if it is in every document."""
    prior = F.col("entity_docs") / n_docs
    posterior = (n_shared_docs + policy.prior_docs * prior) / (
        F.col("form_docs") + policy.prior_docs
    )
    return F.try_divide(F.log(posterior / prior), F.log(1 / prior))


def _terms_outside_spans(precedence: int) -> Column:
    """Return spans for the lowercased terms of `text` that do not start within one of its `spans`."""

    def drop_overlapping(spans: Column) -> Column:
        return bind_once(
            cumulative_coverage(spans),
            lambda coverage: F.filter(
                spans, lambda span, i: span["byte_start"] >= coverage[i]
            ),
        )

    mask = F.lit(f"[{TERM_KIND.upper()}]")
    matches = find_match_spans(F.col("text"), TERM_PATTERN)
    terms = F.transform(
        matches,
        lambda term: match_to_span(
            term, precedence, TERM_KIND, F.lower(term["value"]), mask
        ),
    )
    return F.filter(
        bind_once(F.sort_array(F.concat("spans", terms)), drop_overlapping),
        lambda span: span["kind"] == TERM_KIND,
    )


def _stem(term: Column, policy: RedactionPolicy) -> Column:
    return F.concat(F.substring(term, 1, policy.stem_length), F.lit("*"))


def _hash_term_forms(term: Column, policy: RedactionPolicy) -> Column:
    """Return the hashes of a term and its stem. Both forms are scored the same way."""
    return F.array(F.xxhash64(term), F.xxhash64(_stem(term, policy)))
