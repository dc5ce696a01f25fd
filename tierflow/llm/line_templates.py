"""Remove lines whose template recurs across documents, such as footers, bylines and log lines.

Lines are grouped with a fixed-depth parse tree, as in Drain (He et al., 2017): first by token
count, then by leading tokens. Drain then merges each leaf's lines sequentially. This implementation
identifies variable fields from per-leaf token frequencies instead, so the result is independent of
row order and no task has to hold an entire leaf. Only built-in DataFrame and SQL functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierflow.functions.sql import exprs, literal, quoted
from tierflow.llm.frames import bloom_semi_join
from tierflow.operators.joins import join_skewed
from tierflow.storage.scratch import materialise

WILDCARD = "<*>"

_DIGEST_SQL = "unhex(md5(string(text))) AS digest"


@dataclass(frozen=True)
class TemplateRules:
    """Settings for extracting line templates and deciding which ones recur.

    Tokens are split on whitespace. A token containing a digit is always variable, unless the line
    has no plain word (a token with letters and no digits). The first ``leading_tokens`` tokens
    select the leaf. The rest are ranked by frequency at their position within the leaf: the top
    ``similarity`` fraction, including ties, are constant and the others are variable. A template
    recurs if it appears in at least ``min_documents`` distinct texts.
    """

    leading_tokens: int = 2
    similarity: float = 0.5
    min_documents: int = 5

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 0
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError(f"Out of range: {self}")


def drop_template_lines(
    documents: DataFrame,
    rules: TemplateRules = TemplateRules(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines matching a recurring template from ``text``, keeping all rows and columns.

    Adds or replaces the ``lines_removed`` column. With ``keep_first``, a template's lines are kept
    in the text with the smallest ``doc_id``, so no passage is lost from the corpus entirely. Null
    ids sort last, and ties are broken by text digest.

    Lines are split on line feeds, and retained lines are unchanged. Blank lines and null or empty
    texts are always preserved. Identical texts, whether or not the rows are duplicates, count as
    one document and get the same result. Lines are parsed in full regardless of length, and empty
    input produces empty output.
    """
    matches = find_template_lines(documents, rules)
    if keep_first:
        matches = matches.filter("NOT is_first")
    lines_to_drop = matches.groupBy("digest").agg(
        *exprs("flatten(collect_list(numbers)) AS numbers")
    )
    rows = documents.selectExpr("struct(*) AS document", _DIGEST_SQL)
    annotated = join_skewed(
        rows, materialise(lines_to_drop), "digest", "left"
    ).selectExpr(
        "document",
        "numbers",
        r"if(numbers IS NULL, NULL, split(document.text, '\n')) AS lines",
    )
    retained_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), numbers), i -> lines[i])"
    )
    columns = {name.lower(): f"document.{quoted(name)}" for name in documents.columns}
    columns["text"] = (
        rf"if(numbers IS NULL, document.text, array_join({retained_lines_sql}, '\n')) AS text"
    )
    columns["lines_removed"] = (
        "bigint(coalesce(array_size(numbers), 0)) AS lines_removed"
    )
    return annotated.selectExpr(*columns.values())


def find_template_lines(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return one row per recurring ``template`` and matching text, identified by its MD5 ``digest``.

    ``numbers`` holds the zero-based matching line numbers. ``documents`` is the number of distinct
    texts containing the template, and ``is_first`` flags the one with the smallest id.
    """
    lines = _find_frequent_leaf_lines(documents, rules)
    matched = join_skewed(
        lines.drop("line"), _extract_templates(lines, rules), ["leaf", "line_id"]
    )
    occurrences = materialise(
        matched.groupBy("template", "digest").agg(
            *exprs("min(doc_id) AS doc_id", "flatten(collect_list(numbers)) AS numbers")
        )
    )
    first_digest_sql = (
        "min(struct(doc_id IS NULL, doc_id, digest)).digest AS first_digest"
    )
    template_stats = occurrences.groupBy("template").agg(
        *exprs("count(*) AS documents", first_digest_sql)
    )
    recurring = template_stats.filter(f"documents >= {rules.min_documents}")
    return join_skewed(occurrences, recurring, "template").selectExpr(
        "template",
        "documents",
        "digest",
        "numbers",
        "digest = first_digest AS is_first",
    )


def _find_frequent_leaf_lines(documents: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each text's distinct masked lines from leaves with at least ``min_documents`` texts.

    Most prose lines are the only line in their leaf, so only two hashes are shuffled for each.
    """
    has_word_sql = (
        r"exists(tokens, t -> t RLIKE r'\p{L}' AND t NOT RLIKE r'\d') AS has_word"
    )
    leading_tokens_sql = _mask_variable_tokens(
        f"slice(tokens, 1, {rules.leading_tokens})"
    )
    lines = (
        documents.selectExpr("doc_id", _DIGEST_SQL, "string(text) AS text")
        .selectExpr(
            "doc_id", "digest", r"posexplode(split(text, '\n')) AS (number, line)"
        )
        .filter(r"line RLIKE r'\S'")
        .selectExpr("doc_id", "digest", "number", f"{_tokens('line')} AS tokens")
        .selectExpr("*", has_word_sql)
        .selectExpr("*", f"xxhash64(size(tokens), {leading_tokens_sql}) AS leaf")
    )
    leaf_counts = lines.groupBy("leaf").agg(
        *exprs("count(DISTINCT xxhash64(digest)) AS documents")
    )
    frequent_leaves = materialise(
        leaf_counts.filter(f"documents >= {rules.min_documents}")
    )
    masked = bloom_semi_join(lines, frequent_leaves, "leaf").selectExpr(
        "doc_id",
        "digest",
        "number",
        "leaf",
        f"array_join({_mask_variable_tokens('tokens')}, ' ') AS line",
    )
    distinct_lines = masked.groupBy("digest", "leaf", "line").agg(
        *exprs("min(doc_id) AS doc_id", "collect_set(number) AS numbers")
    )
    return materialise(distinct_lines.selectExpr("*", "xxhash64(line) AS line_id"))


def _extract_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the ``template`` of each distinct line whose constant tokens meet the minimum support."""
    distinct_lines = materialise(lines.groupBy("leaf", "line_id", "line").count())
    fields = (
        distinct_lines.selectExpr("*", "posexplode(split(line, ' ')) AS (place, token)")
        .filter(f"place >= {rules.leading_tokens}")
        .selectExpr(
            "line_id", "count", "place", "xxhash64(leaf, place, token) AS field"
        )
    )
    support = fields.groupBy("field").agg(*exprs("sum(count) AS support"))
    frequent_fields = join_skewed(
        fields, support.filter(f"support >= {rules.min_documents}"), "field"
    )
    ranked_fields = frequent_fields.groupBy("line_id").agg(
        *exprs("sort_array(collect_list(struct(support, place)), false) AS fields")
    )
    min_constants_sql = (
        f"int(ceil({rules.similarity} * (size(tokens) - {rules.leading_tokens})))"
    )
    constant_positions_sql = (
        "filter(fields, f -> f.support >= get(fields, needed - 1).support).place"
    )
    leading_positions_sql = f"slice(places, 1, {rules.leading_tokens})"
    template_tokens_sql = f"""concat(
        transform(constant, i -> struct(i AS place, tokens[i] AS token)),
        transform(array_except(places, constant), i -> struct(i AS place, '{WILDCARD}' AS token))
    )"""
    return (
        distinct_lines.join(ranked_fields, "line_id", "left")
        .selectExpr("*", "split(line, ' ') AS tokens")
        .selectExpr(
            "*",
            f"{min_constants_sql} AS needed",
            "sequence(0, size(tokens) - 1) AS places",
        )
        .filter("coalesce(array_size(fields), 0) >= needed")
        .selectExpr(
            "*",
            f"concat({leading_positions_sql}, coalesce({constant_positions_sql}, array())) AS constant",
        )
        .selectExpr(
            "leaf",
            "line_id",
            f"array_join(sort_array({template_tokens_sql}).token, ' ') AS template",
        )
    )


def _tokens(line_sql: str) -> str:
    """Return SQL that splits on ASCII whitespace, normalising it to spaces to avoid a regex split."""
    for whitespace in "\t\v\f\r":
        line_sql = f"replace({line_sql}, chr({ord(whitespace)}), ' ')"
    return f"array_remove(split({line_sql}, ' '), '')"


def _mask_variable_tokens(tokens_sql: str) -> str:
    return rf"transform({tokens_sql}, t -> if(t RLIKE r'\d' AND has_word, {literal(WILDCARD)}, t))"
