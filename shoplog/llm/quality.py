"""Quality rules that look at a document and at the lines it shares with others.

A line that many different documents of one host carry is boilerplate: menus,
licence notes, footers.  It is taken out of the texts, and documents that have too
little left are rejected.  Everything is a DataFrame expression; no Python runs on the
executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplog.llm.rows import any_names, row_key, with_text

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# A line is boilerplate of a host if more than this many different documents have it.
LINE_DOCUMENTS = 20
# A document is depleted if less than this part of its words is left.
LEAST_LEFT = 0.3

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def _has_word(line: Column) -> Column:
    return F.length(F.trim(F.translate(line, SPACES, " " * len(SPACES)))) > 0


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_measures(docs: DataFrame) -> DataFrame:
    """Adds counts of each text to ``docs`` (a string column ``text`` without nulls):

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in runs of three that the text has twice or more)."""
    lines = F.filter(F.split("text", "\n"), _has_word)
    # xxhash64 of a run stands for it: only runs of one text are compared
    runs = F.when(
        F.size("_words") >= 3,
        F.transform(
            F.sequence(F.lit(1), F.size("_words") - 2),
            lambda i: F.xxhash64(
                F.element_at("_words", i), F.element_at("_words", i + 1), F.element_at("_words", i + 2)
            ),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    # runs in the order of their hashes: equal ones are neighbours
    in_order = F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.array_sort(F.transform("_runs", lambda x, i: F.struct(x.alias("run"), i.alias("at")))),
    )
    repeated = F.array_sort(
        F.transform(
            F.filter(
                "_in_order",
                lambda x, i: (x["run"] == F.get("_in_order", i - 1)["run"]).eqNullSafe(True)
                | (x["run"] == F.get("_in_order", i + 1)["run"]).eqNullSafe(True),
            ),
            lambda x: x["at"],
        )
    )
    # a run covers three words, or fewer if the next one begins among them
    covered = F.aggregate(
        F.transform("_repeated", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_repeated", i + 1) - at, F.lit(3)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return (
        docs.withColumn("_words", _split_words(F.col("text")))
        .withColumn("_lines", lines)
        .withColumn("_runs", runs)
        .withColumn("_in_order", in_order)
        .withColumn("_repeated", repeated)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": _count_of(F.col("text"), SYMBOLS).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            }
        )
        .drop("_words", "_lines", "_runs", "_in_order", "_repeated")
    )


def _plain(text: Column) -> Column:
    """Lines are equal if they are after folding case and trimming."""
    return F.lower(F.translate(text, "\t\x0b\f\r", "    "))


def _lines(docs: DataFrame) -> DataFrame:
    """The hash of each line with a word, in lower case and without outer spaces."""
    lines = docs.select("doc", "host", F.explode(F.split(_plain(F.col("text")), "\n")).alias("line"))
    return lines.withColumn("line", F.trim("line")).where("line != ''").withColumn("line", F.xxhash64("line"))


def _host(host: str) -> Column:
    return F.coalesce(F.col(host).cast("string"), F.lit(""))


@any_names
def remove_host_boilerplate(docs: DataFrame, host: str = "source", line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that more than ``line_documents`` different texts
    of their host have.

    All rows and columns stay; ``n_chars``, where there is one, follows the text.
    Copies of one text on a host count as one document, so being copied does not
    make a text boilerplate.  Null texts and blank lines stay as they are, and
    documents with a null host form a host of their own."""
    given = docs.select(row_key().alias("doc"), _host(host).alias("host"), "text")
    lines = _lines(given)
    texts = lines.select("host", "line", F.col("doc.text").alias("text")).distinct()
    frequent = texts.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > line_documents)
    found = (
        lines.join(frequent.select("host", "line"), ["host", "line"])
        .groupBy(F.col("doc").alias("_doc"), F.col("host").alias("_host"))
        .agg(F.collect_set("line").alias("_frequent"))  # at most the lines of one document
    )
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_frequent", F.xxhash64(F.trim(_plain(line)))))
    joined = docs.withColumns({"_doc": row_key(), "_host": _host(host)}).join(found, ["_doc", "_host"], "left")
    cleaned = F.when(F.col("_frequent").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("text"))
    return with_text(joined, cleaned).select(*docs.columns)


def judge_quality(
    docs: DataFrame, host: str = "source", line_documents: int = LINE_DOCUMENTS, least_left: float = LEAST_LEFT
) -> DataFrame:
    """The measures of every document, its text without its host's boilerplate, and
    whether that is worth keeping.

    Returns for each input row ``doc_id``, ``text`` as ``remove_host_boilerplate``
    leaves it, the columns of ``text_measures`` for the text as it was,
    ``n_boilerplate_words`` (those taken out), ``base_failed`` (under 50 words, or
    over half of them in repeated runs) and ``kept``.  A document that passes the
    base rules is kept if 50 words and ``least_left`` of what it had are left.

    A null text is empty.  No documents give no rows."""
    given = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), _host(host).alias("host"))
    measured = text_measures(given).select("doc_id", "text", "host", *MEASURES)
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (
        remove_host_boilerplate(measured, "host", line_documents)
        .withColumn("n_boilerplate_words", F.col("n_words") - F.size(_split_words(F.col("text"))))
        .withColumn(
            "base_failed",
            (F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        )
        .withColumn(
            "kept", ~F.col("base_failed") & (left >= LEAST_WORDS) & (left >= F.lit(least_left) * F.col("n_words"))
        )
        .select("doc_id", "text", *MEASURES, "n_boilerplate_words", "base_failed", "kept")
    )
