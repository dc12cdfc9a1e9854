"""Remove boilerplate lines, including those that vary by a date, counter or name, using log template mining.

Uses a fixed-depth parse tree (He et al., "Drain", 2017) that routes each line to a leaf by its token count and leading
tokens. Within a leaf, templates are derived from token frequencies rather than arrival order, so the result does not
depend on partitioning. Everything is implemented with DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needmap.functions.nested import let, record
from needmap.llm.execution import require, unique_column_name, text_or_empty
from needmap.operators.frames import salted_join, with_column_once
from needmap.session import materialize_as_table

WILDCARD = "<*>"
MAX_BROADCAST_KEYS = 1_000_000


def find_recurring_lines(
    docs: DataFrame, *, min_documents: int = 10, depth: int = 2, similarity: float = 0.7
) -> DataFrame:
    """Find the lines whose template occurs in at least ``min_documents`` documents.

    Returns ``doc_id``, ``version`` (a hash of the text), zero-based ``line_no``, ``template``, the template's
    ``n_documents`` and their smallest id, ``first_id``. Lines are split on line feeds and tokens on ASCII whitespace.

    A token containing a digit is a variable field, unless every token in the line contains one. A token that is rare at
    its position in the leaf is also variable; leaves are keyed by token count and the first ``depth`` tokens. A line
    only has a template if at least a ``similarity`` fraction of its tokens recur in the leaf. Blank lines and rows with
    a null id are skipped, and rows with the same id count as one document.
    """
    require(
        min_documents > 1 and depth >= 0,
        "min_documents must be at least 2, and depth not negative",
    )
    require(0 < similarity <= 1, "similarity must be in (0, 1]")
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64(text_or_empty()).alias("version"), "text"
    )
    lines = texts.select(
        "doc_id",
        "version",
        F.posexplode(F.split(text_or_empty(), "\n")).alias("line_no", "line"),
    )
    prefix = F.regexp_extract("line", rf"\A\s*(?:\S+\s*){{0,{depth}}}", 0)
    leaf_key = F.xxhash64(
        F.size(_tokenize_line(F.col("line"))),
        _tokenize_line(_mask_numeric_tokens(prefix)),
    )
    lines = lines.where(F.col("line").rlike(r"\S")).withColumn("leaf", leaf_key)

    # Only leaves with enough lines can contain a recurring template, so this filter avoids parsing most prose.
    frequent_leaves = (
        lines.groupBy("leaf")
        .count()
        .where(F.col("count") >= min_documents)
        .select("leaf")
    )
    masked = F.when(
        F.col("line").rlike(r"(?<!\S)[^\s\d]++(?!\S)"),
        _mask_numeric_tokens(F.col("line")),
    ).otherwise(F.col("line"))
    parsed = _join_skewed(lines, frequent_leaves, "leaf", "doc_id").withColumn(
        "line", F.array_join(_tokenize_line(masked), " ")
    )
    parsed = materialize_as_table(parsed.withColumn("shape", F.unhex(F.md5("line"))))

    distinct_lines = parsed.groupBy("shape", "leaf", "line").agg(
        F.count_distinct("doc_id").alias("weight")
    )
    templates = materialize_as_table(
        _infer_templates(
            materialize_as_table(distinct_lines), min_documents, similarity
        )
    )
    occurrences = parsed.select("shape", "doc_id", "version", "line_no")
    matched = salted_join(occurrences, templates, "shape", "doc_id", "inner").drop(
        "shape"
    )
    matched = materialize_as_table(
        matched.withColumn("cluster", F.unhex(F.md5("template")))
    )
    template_stats = matched.groupBy("cluster").agg(
        F.count_distinct("doc_id").alias("n_documents"),
        F.min("doc_id").alias("first_id"),
    )
    recurring = _join_skewed(
        matched,
        template_stats.where(F.col("n_documents") >= min_documents),
        "cluster",
        "doc_id",
    )
    return recurring.select(
        "doc_id", "version", "line_no", "template", "n_documents", "first_id"
    )


def drop_template_lines(
    docs: DataFrame,
    *,
    keep_first: bool = True,
    min_share: float = 0,
    name: str = "dropped_lines",
    **options,
) -> DataFrame:
    """Remove recurring lines from ``text`` and add an array of the removed line numbers.

    ``options`` are passed to ``find_recurring_lines``. With ``keep_first``, the document with the smallest id keeps a
    template's lines, so one copy of a heavily duplicated text remains. Texts with nothing to remove, such as null or
    empty texts or those with a null id, are unchanged. Lines that repeat in too few documents are kept, and duplicate
    rows get the same result. A very long text is parsed line by line, then held in memory as an array of lines.

    A row is dropped only if it retains less than ``min_share`` of its non-whitespace characters. Such a text is mostly
    a duplicate of others, and what is left of it would no longer be detected as one.
    """
    require(0 <= min_share <= 1, "min_share must be from 0 to 1")
    lines = find_recurring_lines(docs, **options)
    lines = lines.where("doc_id != first_id") if keep_first else lines
    key_col = unique_column_name(docs, "_key")
    dropped_col = unique_column_name(docs, "_gone")
    lines_to_drop = lines.groupBy(F.struct("doc_id", "version").alias(key_col)).agg(
        F.sort_array(F.collect_set("line_no")).alias(dropped_col)
    )
    rows = docs.withColumn(
        key_col, F.struct("doc_id", F.xxhash64(text_or_empty()).alias("version"))
    ).join(lines_to_drop, key_col, "left")

    def remove_lines(all_lines: Column) -> Column:
        kept_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_col
        )
        return F.array_join(
            F.transform(kept_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    cleaned_text = let(F.split(text_or_empty(), "\n"), remove_lines)
    text = F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(cleaned_text)
    result = F.struct(
        text.alias("text"), F.coalesce(dropped_col, F.array()).alias(name)
    )
    rows = with_column_once(rows, key_col, result)
    if min_share:
        chars_after, chars_before = (
            F.length(F.regexp_replace(col, r"\s+", ""))
            for col in (F.col(key_col)["text"], F.col("text"))
        )
        rows = rows.where(
            F.col(dropped_col).isNull() | (chars_after >= min_share * chars_before)
        )
    return rows.withColumns(
        {field: F.col(key_col)[field] for field in ("text", name)}
    ).drop(key_col, dropped_col)


def _infer_templates(
    distinct_lines: DataFrame, min_support: int, similarity: float
) -> DataFrame:
    """Return the ``template`` of each distinct masked line that has one.

    A line's threshold is the lowest support among the top ``similarity`` fraction of its tokens. Tokens with at most
    half that support are variable fields. Using a per-line threshold keeps different templates in one leaf separate.
    """
    tokens = distinct_lines.select(
        "shape",
        "leaf",
        "weight",
        F.posexplode(F.split("line", " ")).alias("position", "token"),
    )
    fields = tokens.select(
        "shape",
        "weight",
        "position",
        F.xxhash64("leaf", "position", "token").alias("field"),
    )
    support = (
        fields.groupBy("field")
        .agg(F.sum("weight").alias("support"))
        .where(F.col("support") >= min_support)
    )
    frequent_fields = _join_skewed(fields, support, "field", "shape")
    frequent_fields = frequent_fields.groupBy("shape").agg(
        F.sort_array(F.collect_list(F.struct("support", "position")), False).alias(
            "known"
        )
    )

    rows = distinct_lines.join(frequent_fields, "shape").select(
        "shape", "known", F.split("line", " ").alias("tokens")
    )
    n_required = F.ceil(F.size("tokens") * similarity - 1e-9).cast("int")
    rows = rows.withColumn("bar", F.get("known", n_required - 1)["support"]).where(
        F.col("bar").isNotNull()
    )
    constant_positions = F.filter(
        "known", lambda field: 2 * field["support"] > F.col("bar")
    )["position"]
    variable_positions = F.array_except(
        F.sequence(F.lit(0), F.size("tokens") - 1), constant_positions
    )
    parts = F.concat(
        F.transform(
            constant_positions, lambda pos: record(at=pos, token=F.col("tokens")[pos])
        ),
        F.transform(
            variable_positions, lambda pos: record(at=pos, token=F.lit(WILDCARD))
        ),
    )
    return rows.select(
        "shape", F.array_join(F.sort_array(parts)["token"], " ").alias("template")
    )


def _join_skewed(df: DataFrame, counts: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Inner join narrow ``counts`` on a possibly skewed ``key``: broadcast if small enough, otherwise salted."""
    counts = materialize_as_table(counts)
    if counts.count() <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(counts), key)
    return salted_join(df, counts, key, salt_by, "inner")


def _tokenize_line(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def _mask_numeric_tokens(line: Column) -> Column:
    return F.regexp_replace(line, r"(?<!\S)[^\s\d]*+\d\S*", WILDCARD)
