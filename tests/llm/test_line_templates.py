"""Tests for template line removal. All log lines and bylines are synthetic."""

import re
from collections import Counter, defaultdict
from math import ceil

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, random_text, stored_rows
from tierflow.llm import queries
from tierflow.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_template_lines,
)


def brute_force(texts, rules=TemplateRules()):
    """Map each input text to the same text with its template lines removed."""
    prefix_len = rules.leading_tokens

    def mask_variables(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        is_variable = [bool(re.search("[0-9]", token)) for token in tokens]
        has_word = any(
            any(map(str.isalpha, t)) and not v for t, v in zip(tokens, is_variable)
        )
        return tuple(
            "<*>" if v and has_word else t for t, v in zip(tokens, is_variable)
        )

    def extract_fields(line):
        return [
            (len(line), line[:prefix_len], i, line[i])
            for i in range(prefix_len, len(line))
        ]

    def infer_template(line):
        counts = [support[field] for field in extract_fields(line)]
        if not counts:
            return line
        cutoff = sorted(counts)[-ceil(rules.similarity * len(counts))]
        suffix = (
            token if count >= cutoff else "<*>"
            for token, count in zip(line[prefix_len:], counts)
        )
        return (*line[:prefix_len], *suffix) if cutoff >= rules.min_documents else ()

    lines_by_text = {text: set(map(mask_variables, text.split("\n"))) for text in texts}
    support = Counter(
        field
        for lines in lines_by_text.values()
        for line in lines
        for field in extract_fields(line)
    )
    texts_by_template = defaultdict(set)
    for text, lines in lines_by_text.items():
        for template in filter(None, map(infer_template, lines)):
            texts_by_template[template].add(text)
    return {
        text: "\n".join(
            line
            for line in text.split("\n")
            if len(texts_by_template[infer_template(mask_variables(line))])
            < rules.min_documents
        )
        for text in lines_by_text
    }


def page(seed):
    byline = f"Posted by {random_text(seed, 1)} in {['news', 'sport', 'art'][seed % 3]} with love"
    log_line = f"12:{seed:02d} connection  from 10.0.0.{seed} closed\r"
    return f"{byline}\n{random_text(seed, 12)}\n\n{log_line}\n{seed} {seed * 7} {seed * 13}"


def test_masks_variable_fields_and_drops_template_lines(spark):
    pages_df = documents(spark, [(n, page(n)) for n in range(30)])
    templates_df = (
        find_template_lines(pages_df).select("template", "documents").distinct()
    )
    assert sorted(templates_df.collect()) == [
        ("<*> connection from <*> closed", 30),
        ("Posted by <*> in <*> with love", 30),
    ]
    cleaned_df = drop_template_lines(pages_df)
    assert cleaned_df.columns == [*pages_df.columns, "lines_removed"]
    assert sorted(
        cleaned_df.select("doc_id", "text", "lines_removed", "digest").collect()
    ) == [
        (n, f"{random_text(n, 12)}\n\n{n} {n * 7} {n * 13}", 2, "extra")
        for n in range(30)
    ]


def test_keep_first_preserves_template_lines_in_first_document(spark):
    pages_df = documents(spark, [(n or None, page(n)) for n in range(8)])
    cleaned_df = drop_template_lines(
        pages_df.selectExpr("*", "9 AS lines_removed"), keep_first=True
    )
    removed_counts = dict(cleaned_df.select("doc_id", "lines_removed").collect())
    assert removed_counts == {None: 2, 1: 0, **dict.fromkeys(range(2, 8), 2)}


def test_duplicate_documents_intra_document_repeats_and_edge_cases_are_unchanged(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *((100 + n, "a copied\narticle") for n in range(20))]
    rows.append((200, "\n".join(f"step {n} of one job" for n in range(50))))
    rows += [(300 + n, f"only four times\n{random_text(n, 5)}") for n in range(4)]
    cleaned_df = drop_template_lines(documents(spark, rows))
    assert Counter(
        map(tuple, cleaned_df.select("doc_id", "text").collect())
    ) == Counter(rows)
    assert drop_template_lines(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, recording):
    texts = dict(stored_rows(recording, "documents", "doc_id", "text"))
    expected = brute_force(texts.values())
    cleaned = dict(
        queries.without_template_lines(spark, recording).drop("lines_removed").collect()
    )
    assert cleaned == {doc_id: expected[text] for doc_id, text in texts.items()}
    assert cleaned != texts
