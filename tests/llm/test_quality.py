"""Boundary tests for each quality rule. The low-quality texts are synthetic."""

import re
from collections import Counter

from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import rows
from tillwise.llm import quality
from tillwise.llm.quality import QualityRule


def make_multiline_text(template: str, words: int = 8, num_lines: int = 30) -> str:
    return "\n".join(template.format(generate_text(words, n)) for n in range(num_lines))


def test_each_rule_flags_expected_texts(spark):
    cases = [
        (generate_text(50, 1), []),
        (generate_text(49, 1), ["too_short"]),
        (f"{generate_text(25, 1)} {generate_text(50, 2)} {generate_text(25, 1)}", []),
        (
            f"{generate_text(25, 1)} {generate_text(49, 2)} {generate_text(25, 1)}",
            ["repeated_phrases"],
        ),
        (f"{generate_text(60, 1)} {'x' * 500}", ["word_length"]),
        (generate_text(60, 1) + "#" * 6, []),
        (generate_text(60, 1) + "#*$%&|<", ["symbols"]),
        (" ".join(f"item{n}" for n in range(60)), ["no_stop_words"]),
        (generate_text(200, 1) + "\nok" * 5, ["repeated_lines"]),
        (
            generate_text(100, 1) + f"\n{'y' * 20} {'z' * 100}" * 6,
            ["repeated_lines", "repeated_line_text"],
        ),
        (make_multiline_text("{} the", words=1), ["short_lines"]),
        (make_multiline_text("- {}"), ["bullet_lines"]),
        (make_multiline_text("{}… "), ["ellipsis_lines"]),
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    result_df = (
        quality.assess_quality(docs_df).orderBy("doc_id").select("failed_rules", "kept")
    )
    assert rows(result_df) == [
        (failed_rules, not failed_rules) for _, failed_rules in cases
    ]


def test_filter_keeps_rows_unchanged_and_splits_each_text_once(spark, tmp_path, capsys):
    documents(spark, make_edge_case_documents()).write.parquet(str(tmp_path / "docs"))
    filtered_df = quality.drop_low_quality(spark.read.parquet(str(tmp_path / "docs")))
    expected = [
        (doc_id, text)
        for doc_id, text in make_edge_case_documents()
        if len((text or "").split()) >= 50
    ]
    assert Counter(rows(filtered_df)) == Counter(rows(documents(spark, expected)))
    filtered_df.explain("formatted")
    assert len(re.findall(r"array_remove\(split\(", capsys.readouterr().out)) == 1


def test_supports_custom_rules_and_stop_words(spark):
    docs_df = documents(spark, [(1, "ba ba bo"), (2, "bo bo ba"), (3, None)])
    rules = [QualityRule("too_much_ba", "n_stop_words", per="n_words", at_most=0.5)]
    assert [
        row.kept for row in quality.assess_quality(docs_df, rules, ["ba"]).collect()
    ] == [0, 1, 1]
    assert quality.drop_low_quality(docs_df, rules=[]).count() == 3
