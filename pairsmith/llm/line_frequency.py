"""Quality rules over lines: text statistics of each document and lines that recur across a host's documents.

Lines are normalised and hashed, and for each host the distinct texts that hold
a line are counted, so that exact copies of one document don't make its lines
common. Lines above the limit are removed; a document that loses too much is
rejected. Long lines don't recur by chance, so a few texts are their limit at
any size of a host. Short ones do, the more often the larger the host, so theirs
is a share of its texts. Only hashes and counts are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.session import materialize, work_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5


def line_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_documents: int = 10,
    max_share: float = 0.01,
    long_words: int = 20,
    min_left: float = 0.5,
    min_words: int = 10,
    max_repeated: int = 20,
) -> DataFrame:
    """Judge every document by its own text and by the lines it shares with others of its host.

    Returns, for every row, ``id_col`` and ``text`` (without the removed
    lines), ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_removed_words``, ``base_failed`` and ``kept``. A
    line goes if more than ``max_documents`` distinct texts of the host hold
    it; if it has fewer than ``long_words`` words, they must also be more than
    ``max_share`` of the host's distinct texts. ``base_failed`` marks texts of fewer than ``min_words`` words, or with
    over ``max_repeated`` percent of their words in repeated windows of five.
    The others are kept if at least ``min_left`` of their words are left.

    Null texts count as empty and fail; null hosts form one host. Equal rows
    get equal results. Other input columns are not read.
    """
    folder = work_dir(docs.sparkSession, "line-rules")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.col(host_col).cast("string").alias("host"))
    rows = rows.withColumn("text_key", F.xxhash64("host", "text"))

    seen = rows.select("host", "text_key", F.explode(_lines(F.col("text"))).alias("one"))
    seen = seen.select("host", "text_key", "one.line", (F.col("one.words") >= long_words).alias("long")).distinct()
    seen = materialize(seen, f"{folder}/lines")
    # Only hosts this large have a share above max_documents, so they are few.
    large = rows.select("host", "text_key").distinct().groupBy(F.col("host").alias("of")).agg((max_share * F.count("*")).alias("share"))
    large = F.broadcast(large.filter(F.col("share") > max_documents))
    common = seen.groupBy("host", "line", "long").agg(F.count("*").alias("n")).filter(F.col("n") > max_documents)
    common = common.join(large, F.col("host").eqNullSafe(F.col("of")), "left")
    common = common.filter(F.col("long") | F.col("share").isNull() | (F.col("n") > F.col("share")))
    common = materialize(common.select(F.col("host").alias("of"), F.col("line").alias("common")), f"{folder}/common-lines")
    held = seen.join(common, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("common")))
    held = materialize(held.groupBy("text_key").agg(F.collect_set("line").alias("removed")), f"{folder}/removed-lines")

    judged = _statistics(rows).join(held, "text_key", "left")
    gone = F.coalesce(F.col("removed"), F.array().cast("array<bigint>"))
    lost = F.filter("lines", lambda line: F.array_contains(gone, line["line"]))
    judged = judged.withColumn("n_removed_words", F.aggregate(lost, F.lit(0).cast("bigint"), lambda n, line: n + line["words"]))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(gone, F.xxhash64(_normal(line))))
    return judged.select(
        F.col("id").alias(id_col),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_removed_words",
        failed.alias("base_failed"),
        (~failed & (F.col("n_words") - F.col("n_removed_words") >= min_left * F.col("n_words"))).alias("kept"),
    )


def _normal(text: Column) -> Column:
    """A line in lower case with single spaces, the form in which lines are compared."""
    return F.trim(F.lower(F.regexp_replace(text, r"[\x20\x09\x0B-\x0D]+", " ")))


def _lines(text: Column) -> Column:
    """The hash and word count of every line that has a word."""
    lines = F.filter(F.transform(F.split(text, "\n"), _normal), lambda line: line != "")
    return F.transform(
        lines, lambda line: F.struct(F.xxhash64(line).alias("line"), F.size(F.split(line, " ")).cast("bigint").alias("words"))
    )


def _statistics(rows: DataFrame) -> DataFrame:
    """Add the text statistics and ``lines`` to ``rows``; each column builds on the ones before it."""
    worded = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashed = F.transform("words", lambda word: F.xxhash64(word))
    windows = F.transform(
        F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.when(repeats, F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))))
    twice = F.filter(
        "ordered",
        lambda one, i: (one["window"] == F.get("ordered", i - 1)["window"]) | (one["window"] == F.get("ordered", i + 1)["window"]),
    )
    following = F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1)))
    covered = F.zip_with("starts", following, lambda at, then: F.least(F.lit(WINDOW), F.coalesce(then - at, F.lit(WINDOW))))
    return (
        rows.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
        .withColumn("worded_lines", worded)
        .withColumn("hashes", hashed)
        .withColumn("windows", windows)
        .withColumn("ordered", ordered)
        .withColumn("starts", F.sort_array(twice["at"]))
        .select(
            "id", "text", "text_key", _lines(F.col("text")).alias("lines"),
            F.size("words").cast("bigint").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
            F.char_length(F.regexp_replace("text", SYMBOLS, "")).cast("bigint").alias("n_symbols"),
            (F.size("worded_lines") - F.size(F.array_distinct("worded_lines"))).cast("bigint").alias("n_dup_lines"),
            F.coalesce(F.aggregate(covered, F.lit(0).cast("bigint"), lambda n, k: n + k), F.lit(0).cast("bigint")).alias("n_repeat_words"),
        )
    )
