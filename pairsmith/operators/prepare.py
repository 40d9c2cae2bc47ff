"""DataFrame -> DataFrame operators that check, clean and label prompts.

Every operator adds or filters columns and passes the caller's other columns
through, so they chain with ``DataFrame.transform``. All run as narrow,
codegen'd stages except :func:`dedup_prompts`, which shuffles once on the prompt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsmith.functions import json as J
from pairsmith.functions import text as T
from pairsmith.operators.compute import compute_once


# ---------------------------------------------------------------- transcripts

def transcript_status(df: DataFrame, text_col: str = "text", metadata_col: str = "metadata") -> DataFrame:
    """Add ``source`` (metadata.source) and ``status``: malformed, missing_text, missing_source or ok.

    Only lines read from files can be malformed: those with a ``_corrupt_record``.
    """
    source = F.col(metadata_col).getField("source")
    malformed = F.col("_corrupt_record").isNotNull() if "_corrupt_record" in df.columns else F.lit(False)
    return df.withColumn("source", source).withColumn(
        "status",
        F.when(malformed, "malformed")
        .when(F.col(text_col).isNull(), "missing_text")
        .when(F.col("source").isNull(), "missing_source")
        .otherwise("ok"),
    )


def project_transcript(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split transcripts into usable ``(text, source)`` rows and rejects with a ``status`` reason.

    Returns ``(kept, rejected)``; ``kept`` has the caller's columns minus metadata plus source.
    """
    labelled = transcript_status(df).drop("metadata")
    kept = labelled.where(F.col("status") == "ok").drop("status", "_corrupt_record")
    rejected = labelled.where(F.col("status") != "ok")
    return kept, rejected


def transcript_exchanges(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each transcript by its exchanges: human parts that a bot part directly follows.

    Tags cut the text into parts. White space around a part is stripped, and an
    exchange with an empty part is left out. Adds ``exchange_no`` (from 1, in
    text order), ``prompt`` (sanitized) and ``response``.
    """
    parts = compute_once(df, {text_col: F.split(text_col, f"(?={T.HUMAN_TAG}|{T.BOT_TAG})")})

    def exchange(part: Column, at: Column) -> Column:
        answer = F.get(F.col(text_col), at + 1)
        return F.when(
            part.startswith(T.HUMAN_TAG) & answer.startswith(T.BOT_TAG),
            F.struct(
                T.strip_whitespace(F.substring(part, len(T.HUMAN_TAG) + 1, 2**31 - 1)).alias("prompt"),
                T.strip_whitespace(F.substring(answer, len(T.BOT_TAG) + 1, 2**31 - 1)).alias("response"),
            ),
        )

    found = F.filter(F.transform(text_col, exchange), lambda e: (e["prompt"] != "") & (e["response"] != ""))
    others = [c for c in df.columns if c not in (text_col, "exchange_no", "prompt", "response")]
    rows = parts.select(*others, F.posexplode(found).alias("at", "exchange"))
    return rows.select(
        *others,
        (F.col("at") + 1).cast("bigint").alias("exchange_no"),
        T.sanitize("exchange.prompt").alias("prompt"),
        F.col("exchange.response").alias("response"),
    )


def transcript_questions(text: Column | str) -> Column:
    """All questions of a tagged transcript, in text order, as an array.

    A question runs from a human tag to the next tag. Without a human tag, the
    text before the first bot tag is the only one. White space around a
    question is stripped, and empty ones are left out; null gives null.
    """
    parts = F.split(text, T.HUMAN_TAG)
    asked = F.when(F.size(parts) > 1, F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1)))).otherwise(parts)
    return F.filter(F.transform(asked, lambda p: T.strip_whitespace(T.before_first_bot(p))), lambda q: q != "")


# ------------------------------------------------------------- prompt lines

def _line_fields(record: Column, fields: list[str]) -> Column:
    """The named fields of one parsed line, as a struct.

    ``record`` is bound once (see :func:`pairsmith.functions.json.once`), so a
    filter on any of these fields parses the line once, not once per reference.
    """
    kind = J.line_kind(record)
    value = J.as_string(J.field(record, J.PROMPT_KEY))
    reason = J.once(
        kind,
        lambda k: F.when(k == "malformed", "malformed")
        .when(k == "not_object", "not_object")
        .when(k == "absent", "missing_prompt")
        .when(k != "string", "not_string")
        .when(T.is_blank(value), "blank"),
    )
    built = {
        "record": record,
        "kind": kind,
        "reject_reason": reason,
        "prompt": J.once(reason, lambda r: F.when(r.isNull(), value)),
        "source": J.as_string(J.field(record, "source")),
        "mapper_source": J.mapper_source(record),
    }
    return F.struct(*[built[f].alias(f) for f in fields])


def _with_line_fields(df: DataFrame, line_col: str, fields: list[str]) -> DataFrame:
    """Add the named fields of each parsed line, parsing every line exactly once.

    The fields come out of a generator (one row per line), and Catalyst does
    not push a filter on a generator's output below it, so a later
    ``where`` on ``kind`` or ``reject_reason`` reads the parsed fields instead
    of parsing the line again.
    """
    J.enable_duplicate_keys(df.sparkSession)
    parsed = F.transform(F.array(J.parse_line(line_col)), lambda r: _line_fields(r, fields))
    return df.drop(*[f for f in fields if f in df.columns]).select("*", F.inline(parsed))


def parse_prompt_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse raw JSON lines: add ``record`` (VARIANT or null when malformed) and ``kind``.

    ``kind`` is malformed, not_object, absent, or the JSON type of key 00.
    """
    return _with_line_fields(df, line_col, ["record", "kind"])


def validate_prompt_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Judge each raw prompt line; add ``record``, ``reject_reason``, ``prompt`` and ``source``.

    The first failing check names the reason: malformed, not_object,
    missing_prompt, not_string, blank. ``prompt`` is the 00 string of an
    accepted line, unsanitized; ``source`` is the line's source string, null
    when absent, null or not a string. Blankness is judged before control
    characters are removed, as the pair collector does.
    """
    return _with_line_fields(df, line_col, ["record", "reject_reason", "prompt", "source"])


def require_prompt(df: DataFrame, line_col: str = "line", strict: bool = False) -> DataFrame:
    """Keep JSON object lines that have a 00 key, whatever its type.

    With ``strict=True`` a line without the key (or not an object) fails the
    job instead of being skipped, as the conversation collector's reader does.
    """
    parsed = parse_prompt_lines(df, line_col)
    has_key = ~F.col("kind").isin("malformed", "not_object", "absent")
    if strict:
        check = F.when(has_key, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("prompt line without a 00 key: "), F.col(line_col)))
        )
        return parsed.where(check)
    return parsed.where(has_key)


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a frame with a ``reject_reason`` column into ``(accepted, rejected)``."""
    accepted = df.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = df.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


def require_string(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep lines that are JSON objects whose key 00 holds a string; add ``prompt``."""
    parsed = _with_line_fields(df, line_col, ["kind", "record"])
    return (
        parsed.where(F.col("kind") == "string")
        .withColumn("prompt", J.as_string(J.field("record", J.PROMPT_KEY)))
        .drop("kind", "record")
    )


def default_source(df: DataFrame, default: Column | str, line_col: str = "line") -> DataFrame:
    """Keep lines that are JSON objects and set ``source`` as the corpus mapper does.

    The key's string value when present (JSON null stays null, '' stays ''), or
    ``default`` (a column or literal, such as the input file name) when the key
    is absent. Other keys are untouched; ``record`` keeps the whole object.
    """
    parsed = _with_line_fields(df, line_col, ["record", "kind", "mapper_source"])
    parsed = parsed.where(~F.col("kind").isin("malformed", "not_object"))
    return parsed.withColumn("source", _mapper_source(default)).drop("kind", "mapper_source")


def _mapper_source(default: Column | str) -> Column:
    default_col = F.col(default) if isinstance(default, str) else default
    return F.when(F.col("mapper_source.absent"), default_col).otherwise(F.col("mapper_source.value"))


def map_records(df: DataFrame, default: Column | str, line_col: str = "line") -> DataFrame:
    """The lines the corpus map shows: add ``prompt`` and the mapper's ``source``.

    Kept lines are JSON objects whose 00 is a string with a character outside
    WS (the accepted lines of :func:`validate_prompt_lines`); ``prompt`` is that
    string unchanged and ``source`` is set as in :func:`default_source`.
    ``record`` is the whole object as JSON text, with that source if it had none.
    """
    parsed = _with_line_fields(df, line_col, ["reject_reason", "prompt", "mapper_source", "record"])
    accepted = parsed.where(F.col("reject_reason").isNull()).withColumn("source", _mapper_source(default))
    text = F.to_json("record")
    added = F.concat(F.lit('{"source":'), J.to_string_literal("source"), F.lit(","), F.substring(text, 2, 2**31 - 1))
    whole = F.when(F.col("mapper_source.absent") & F.col("source").isNotNull(), added).otherwise(text)
    return accepted.withColumn("record", whole).drop("reject_reason", "mapper_source")


# ------------------------------------------------------------------ prompts

def reject_blank(df: DataFrame, prompt_col: str = "prompt") -> DataFrame:
    """Keep non-null prompts with a code point outside WS; nothing is trimmed."""
    return df.where(F.col(prompt_col).isNotNull() & ~T.is_blank(prompt_col))


def sanitize_prompts(df: DataFrame, prompt_col: str = "prompt", max_chars: int = T.MAX_PROMPT_CHARS) -> DataFrame:
    """The pair collector's checks and cleaning, in its order; adds ``reject_reason``.

    A null prompt is ``not_string`` and an empty or white-space-only one
    ``blank``, judged on the raw text. Accepted prompts lose control characters
    and are cut to ``max_chars`` code points; they are not trimmed, so a prompt
    of only controls is accepted and becomes ''.
    """
    p = F.col(prompt_col)
    reason = F.when(p.isNull(), "not_string").when(T.is_blank(p), "blank")
    return df.withColumn("reject_reason", reason).withColumn(
        prompt_col, F.when(F.col("reject_reason").isNull(), T.sanitize(p, max_chars)).otherwise(p)
    )


def clean_text(
    col: Column | str, html: bool = True, markdown: bool = True, whitespace: bool = True
) -> Column:
    """The manual cleaning step; each stage can be switched off."""
    c = F.col(col) if isinstance(col, str) else col
    if html:
        c = T.strip_html(c)
    if markdown:
        c = T.strip_markdown(c)
    if whitespace:
        c = T.strip_whitespace(c)
    return c


def clean_prompts(
    df: DataFrame,
    prompt_col: str = "prompt",
    id_col: str = "prompt_id",
    html: bool = True,
    markdown: bool = True,
    whitespace: bool = True,
) -> DataFrame:
    """The manual cleaning step: markup removed, white space stripped, exact duplicates collapsed.

    Null prompts are left out; each prompt is cleaned once, and duplicates of
    the cleaned text keep the row with the lowest ``id_col``.
    """
    kept = df.where(F.col(prompt_col).isNotNull())
    cleaned = compute_once(kept, {prompt_col: clean_text(prompt_col, html, markdown, whitespace)})
    return dedup_prompts(cleaned, prompt_col, id_col)


def dedup_prompts(df: DataFrame, prompt_col: str = "prompt", id_col: str = "prompt_id") -> DataFrame:
    """One row per exact prompt: the one with the lowest ``id_col``, other columns from that row.

    Null prompts are left out. Equality is code point for code point. The
    aggregate is a ``min`` over a struct led by the id, so each task combines
    its own copies before the shuffle and a hot prompt costs one row per task.
    """
    others = [c for c in df.columns if c not in (prompt_col, id_col)]
    best = F.min(F.struct(F.col(id_col), *[F.col(c) for c in others])).alias("_best")
    return (
        df.where(F.col(prompt_col).isNotNull())
        .groupBy(prompt_col)
        .agg(best)
        .select(F.col("_best." + id_col).alias(id_col), prompt_col, *[F.col("_best." + c).alias(c) for c in others])
    )


def stamp_provenance(
    df: DataFrame, source: str | None = None, settings: dict | None = None, source_col: str = "source"
) -> DataFrame:
    """Attach a run's source label and model settings.

    ``source`` overrides the row's own source when given ('' gives ''); otherwise
    the row's source is kept, null included. ``model_settings`` records every
    one of the ``settings`` given to the model factory (default: ``max_tokens`` -1).
    """
    if source is not None:
        df = df.withColumn(source_col, F.lit(source))
    elif source_col not in df.columns:
        df = df.withColumn(source_col, F.lit(None).cast("string"))
    return df.withColumn("model_settings", _setting({"max_tokens": -1} if settings is None else settings))


def _setting(value) -> Column:
    """A setting as a column: dicts as structs, whole numbers as bigint; null for an empty dict."""
    if isinstance(value, dict):
        fields = [_setting(v).alias(k) for k, v in value.items()]
        return F.struct(*fields) if fields else F.lit(None).cast("struct<max_tokens:bigint>")
    if isinstance(value, (list, tuple)):
        return F.array(*map(_setting, value))
    if value is None:
        return F.lit(None).cast("string")
    return F.lit(value).cast("bigint") if type(value) is int else F.lit(value)


def pair_record(df: DataFrame) -> DataFrame:
    """The six pair fields, in record order, with lengths recomputed in code points."""
    return df.select(
        "prompt",
        "response",
        "model_settings",
        "source",
        T.text_length("prompt").alias("prompt_len"),
        T.text_length("response").alias("response_len"),
    )


def conversation_record(df: DataFrame) -> DataFrame:
    """The five conversation fields, in record order; no settings or lengths."""
    return df.select("prompt", "response", "follow_up", "follow_up_response", "source")
