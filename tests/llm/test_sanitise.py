"""Test PII detection against reference regexes and disclosure risk against reference counts. All PII is synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import edge_case_rows, create_docs_df, generate_text
from tests.query_plans import find_plan_nodes, get_physical_plan, capture_written_dfs
from tests.tables import to_sorted_rows
from tillroll.llm import queries
from tillroll.llm.identifiers import BASE_KINDS, make_term_list_kind
from tillroll.llm.sanitise import (
    TILE_SIDE,
    RedactionPolicy,
    find_personal_data,
    sanitise,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"  ..--@+_(é🙂\n0",
    *(
        "a@b.cd",
        "x.y",
        "10.0.0.1",
        "256",
        "1.2",
        "00000000000255",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "00",
    ),
]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def reference_identifier_spans(text: str) -> list[tuple[str, int, int]]:
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    valid_spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def test_report_spans_match_reference_regexes_without_python_udfs(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 40)), "en") for n in range(400)
    ] + edge_case_rows()
    create_docs_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text, _ in rows:
        spans = reference_identifier_spans(text or "")
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
            )
        )

    written_dfs = capture_written_dfs(monkeypatch)
    report_df = queries.personal_data_report(spark, str(tmp_path))
    without_terms = [
        (*row[:-1], ",".join(s for s in row[-1].split(",") if "term" not in s))
        for row in to_sorted_rows(report_df)
    ]
    assert to_sorted_rows(without_terms) == to_sorted_rows(expected)
    assert not any(
        keyword in get_physical_plan(df)
        for df in [report_df, *written_dfs]
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_masking_handles_very_long_inputs_and_many_matches(spark):
    non_pii_texts = [
        "7" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + "@",
        "12, " * 30_000 + "1" * 20,
    ]
    rows = [
        *enumerate(non_pii_texts),
        (10, "é a@b.cd " * 20_000),
        (11, "a@b" + ".c" * 100_000),
    ]
    rows += [(12, "🙂 +49.30.123.45@x.yz 7!")]
    expected = [
        *enumerate(non_pii_texts),
        (10, "é [EMAIL] " * 20_000),
        (11, "[EMAIL]"),
        (12, "🙂 [EMAIL] 7!"),
    ]
    assert (
        to_sorted_rows(sanitise(create_docs_df(spark, rows)).select("doc_id", "text"))
        == expected
    )


def test_disclosing_terms_are_redacted_or_truncated_to_safe_stem(spark):
    rows = [(n, f"the thing is near those {n}") for n in range(100, 300)]
    rows += [
        (1, "Zelda is near Thornbury: z@example.com"),
        (2, "the Z@example.com thing, zelda, Thornbury"),
        (3, "Thornbury is the thing"),
        (4, "once only: 10.0.0.1, the Blue Fever"),
    ]
    docs_df = create_docs_df(spark, [*rows, *edge_case_rows()])
    result_df = sanitise(
        docs_df,
        RedactionPolicy([*BASE_KINDS, make_term_list_kind("illness", ["blue fever"])]),
    )
    masked_rows = [
        (1, "[TERM] is near tho*: [EMAIL]"),
        (2, "the [EMAIL] thing, [TERM], tho*"),
        (4, "[TERM] [TERM]: [IP], the [ILLNESS]"),
    ]
    unchanged_rows = [
        row[:2] for row in [*rows, *edge_case_rows()] if row[0] not in (1, 2, 4)
    ]
    expected = [
        (doc_id, text, text and len(text) or None, "extra")
        for doc_id, text in masked_rows + unchanged_rows
    ]
    assert result_df.dtypes == docs_df.dtypes
    assert to_sorted_rows(
        result_df.select("doc_id", "text", "n_chars", "spans")
    ) == to_sorted_rows(expected)


@pytest.mark.parametrize(
    ("copies", "masked"),
    [(1, "[TERM] tho*, the [EMAIL]"), (30, "[TERM] [TERM], the [EMAIL]")],
)
def test_entity_in_single_text_is_protected_and_duplicates_increase_disclosure_risk(
    spark, copies, masked
):
    non_pii_texts = [f"the thing is near those {n}" for n in range(200)]
    docs_df = create_docs_df(
        spark,
        enumerate(["Zelda Thornbury, the z@example.com"] * copies + non_pii_texts),
    )
    assert to_sorted_rows(sanitise(docs_df).select("doc_id", "text")) == list(
        enumerate([masked] * copies + non_pii_texts)
    )


@pytest.mark.parametrize("side", [TILE_SIDE, 1])
def test_disclosure_matches_corpus_wide_counts_with_skewed_entity(
    spark, large_tables, monkeypatch, side
):
    monkeypatch.setattr("tillroll.llm.sanitise.TILE_SIDE", side)
    texts = [
        f"{generate_text(n % 50, 12)} {generate_text(n, 12)} u{n % 25}@example.com 10.0.0.{n % 25}"
        for n in range(75)
    ]
    texts += [
        f"{generate_text(n, 15)} helpdesk hot@example.com" for n in range(100, 180)
    ]
    texts += [generate_text(n, 30) for n in range(200, 260)] + [texts[0]] * 25
    texts += [
        f"{generate_text(n, 20)} u{n}@example.com"
        for n in range(300, 320)
        for _ in range(1 + n % 3)
    ]

    entities_by_doc = [
        {text[start:end] for _, start, end in reference_identifier_spans(text)}
        for text in texts
    ]
    entity_doc_freq = Counter(
        entity for entities in entities_by_doc for entity in entities
    )
    term_doc_freq = Counter(
        term for text in texts for term in set(re.findall(r"[a-z]+|[0-9]+", text))
    )
    candidate_terms_by_doc = [
        list(re.finditer("[a-z]+", re.sub(r"\S+@.*", "", text))) for text in texts
    ]
    cooccurrences = defaultdict(list)
    for text, entities, terms in zip(texts, entities_by_doc, candidate_terms_by_doc):
        for pair in {(entity, term[0]) for entity in entities for term in terms}:
            cooccurrences[pair].append(text)

    def is_disclosing(entity: str, term: str) -> bool:
        prior = entity_doc_freq[entity] / len(texts)
        posterior = (len(cooccurrences[entity, term]) + prior) / (
            term_doc_freq[term] + 1
        )
        return 1 - math.log(posterior) / math.log(prior) >= 0.8

    expected = [
        (doc_id, *term.span())
        for doc_id, terms in enumerate(candidate_terms_by_doc)
        for term in terms
        if any(is_disclosing(entity, term[0]) for entity in entities_by_doc[doc_id])
    ]
    spans_df = find_personal_data(create_docs_df(spark, enumerate(texts))).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert (
        len(expected) > 100
        and to_sorted_rows(
            spans_df.where("kind = 'term'").select("doc_id", "start", "end")
        )
        == expected
    )


def test_entity_dense_document_is_split_across_partitions_and_common_terms_are_not_paired(
    spark, monkeypatch
):
    monkeypatch.setattr("tillroll.llm.sanitise.TILE_SIDE", 8)
    entries = [f"room {700 + n} is that of u{n}@example.com" for n in range(60)]
    texts = ["\n".join(entries), *entries, *["that is the room of nobody"] * 100]
    written_dfs = capture_written_dfs(monkeypatch)
    result = to_sorted_rows(
        sanitise(create_docs_df(spark, enumerate(texts))).select("doc_id", "text")
    )
    masked_entry = "room [TERM] is that of [EMAIL]"
    assert result == list(
        enumerate(["\n".join([masked_entry] * 60), *[masked_entry] * 60, *texts[61:]])
    )

    (cooccurrences_df,) = (
        df for df in written_dfs if {"text_id", "form", "entity"} <= set(df.columns)
    )
    partition_sizes = [
        row["count"]
        for row in cooccurrences_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    # Only the room numbers remain, each in two forms: the full term and its stem.
    assert (
        sum(partition_sizes) == 2 * (60 * 60 + 60)
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize(("max_forms", "stored_terms"), [(2**18, 2), (12, 3)])
def test_common_terms_are_filtered_before_shuffle_by_bounded_broadcast(
    spark, monkeypatch, max_forms, stored_terms
):
    monkeypatch.setattr("tillroll.llm.sanitise.MAX_COMMON_FORMS", max_forms)
    # "helpdesk" is common, but co-occurs with an entity that is also common.
    pii_rows = [
        (1, "Zelda is near the z@example.com"),
        *[(2, "the helpdesk is hot@example.com")] * 200,
    ]
    # "the" and "is" each account for over 1/12 of the total count, including the edge-case rows.
    non_pii_rows = [
        *[(3, "the end is")] * 5000,
        *[(4, "near")] * 20,
        *(row[:2] for row in edge_case_rows()),
    ]
    written_dfs = capture_written_dfs(monkeypatch)
    result_df = sanitise(create_docs_df(spark, pii_rows + non_pii_rows)).select(
        "doc_id", "text"
    )
    masked_rows = [
        (1, "[TERM] is near the [EMAIL]"),
        *[(2, "the [TERM] is [EMAIL]")] * 200,
    ]
    assert to_sorted_rows(result_df) == to_sorted_rows(masked_rows + non_pii_rows)

    (terms_df,) = (df for df in written_dfs if "span" in df.columns)
    assert len(terms_df.collect()) == stored_terms
    (broadcast_node,) = (
        node
        for node in find_plan_nodes(terms_df, "BroadcastExchange")
        if "form_docs" in node.schema().fieldNames()
    )
    assert 0 < broadcast_node.metrics().apply("numOutputRows").value() < max_forms


def test_term_extraction_avoids_sort_and_aggregate_and_preserves_edge_case_rows(
    spark, monkeypatch
):
    non_pii_rows = [
        *[(2, "the end is near")] * 200,
        (None, None),
        *(row[:2] for row in edge_case_rows()),
    ]
    docs_df = create_docs_df(
        spark,
        [(doc_id, "Zelda is near z@example.com") for doc_id in (1, 1, None)]
        + non_pii_rows,
    )
    written_dfs = capture_written_dfs(monkeypatch)
    masked_rows = [(doc_id, "[TERM] is near [EMAIL]") for doc_id in (1, 1, None)]
    assert to_sorted_rows(sanitise(docs_df).select("doc_id", "text")) == to_sorted_rows(
        masked_rows + non_pii_rows
    )

    (terms_df,) = (df for df in written_dfs if "span" in df.columns)
    assert (
        find_plan_nodes(terms_df, "ShuffledHashJoin")
        and not find_plan_nodes(terms_df, "Sort")
        and not find_plan_nodes(terms_df, "HashAggregate")
    )


def test_entity_in_every_document_has_no_disclosing_terms_and_empty_input_returns_no_rows(
    spark, empty
):
    docs_df = create_docs_df(spark, [(1, "ask a@b.cd"), (2, "do ask a@b.cd")])
    assert to_sorted_rows(sanitise(docs_df).select("text")) == [
        ("ask [EMAIL]",),
        ("do ask [EMAIL]",),
    ]
    assert find_personal_data(empty).collect() == []
