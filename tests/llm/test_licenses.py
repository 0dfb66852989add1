import random
import re
from collections import Counter

import pytest

from fetchlens.llm.license_templates import NOTICES, Template, base_phrase
from fetchlens.llm.licenses import scan_licenses
from tests.llm.corpus import (
    make_edge_case_documents,
    get_executed_plan,
    prose,
    table,
    add_conflicting_columns,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force_license_scan(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def collect_license_findings(spark, texts: list[str], **options) -> list:
    return sorted(scan_licenses(table(spark, enumerate(texts)), **options).collect())


def test_base_phrases_match_brute_force(spark):
    rng = random.Random(5)
    parts = [
        "CC",
        "by",
        "cc-BY",
        "General public",
        "license",
        "all",
        "RIGHTS reserved",
        "x",
        "byé",
    ]
    separators = [" ", " ", "-", "_", "\n", "\x00", "\x7f, ", "\u00a0", ""]
    texts = [
        "".join(rng.choice(separators) + rng.choice(parts) for _ in range(n))
        for n in range(150)
    ]
    rows = [
        *enumerate([*texts, "cc by, all rights reserved. " * 1_000]),
        *make_edge_case_documents(),
    ]
    result_df = scan_licenses(add_conflicting_columns(table(spark, rows)))
    assert not re.search("Python|Pandas|Arrow|NestedLoop", get_executed_plan(result_df))
    findings = result_df.collect()
    assert Counter(row[:6] for row in findings) == Counter(
        (doc_id, *brute_force_license_scan(text)) for doc_id, text in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {*row.labels.split(","), ""}
        for row in findings
    )
    assert all((row.score == 0) == (row.labels == "") for row in findings)


def test_detects_every_notice_embedded_in_prose(spark):
    findings = collect_license_findings(
        spark,
        [f"{prose(1)} {template.notice.upper()}\n{prose(2)}" for template in NOTICES],
    )
    for row, template in zip(findings, NOTICES, strict=True):
        assert template.label in row.labels.split(",")
        assert row.score == 1


def test_fuzzy_match_requires_exact_key_phrases(spark):
    cases = {
        "Licensed under the Apache License (v 2.0)": "apache-2.0",
        "Licensed under the Apache License, Version 1.1": "",
        "Licensed under the Apache License that we first saw in the version 2.0": "",
        "Released under the MIT alumni License": "",
        "Er kam mit dem Zug, under the license of the railway": "",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    }
    findings = collect_license_findings(spark, list(cases))
    assert [row.labels for row in findings] == list(cases.values())
    assert 0.5 < findings[0].score < 1


def test_case_folding_is_ascii_only(spark):
    findings = collect_license_findings(
        spark, ["KEEP out", "\u212aeep out"], templates=[base_phrase("no", "keep out")]
    )
    assert [row.labels for row in findings] == ["no", ""]


def test_handles_empty_input_and_rejects_key_phrase_missing_from_notice(spark):
    assert collect_license_findings(spark, []) == []
    with pytest.raises(ValueError, match="key phrases"):
        collect_license_findings(
            spark, [], templates=[Template("odd", "some notice", ("other words",))]
        )
