"""JSON Lines readers and writers for the dataset's record files.

Records use short wire keys on disk (``00`` for the prompt, ``01`` for the
response, ``02``/``03`` for the second exchange, ``00_len``/``01_len`` for
lengths) and readable names inside the engine. Wire names are hazardous in
SQL (``selectExpr("00")`` is the integer 0), so they appear only here.

Outputs are folders of part files. Prompt folders are overwritten; pair,
conversation and failure folders are appended to, so later runs add to what
earlier runs wrote. Null values are written as explicit JSON nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pairsmith.functions import json as J

TRANSCRIPT_SCHEMA = StructType(
    [
        StructField("text", StringType()),
        StructField("metadata", StructType([StructField("source", StringType())])),
        StructField("_corrupt_record", StringType()),
    ]
)

SETTINGS_TYPE = StructType([StructField("max_tokens", LongType())])

PROMPT_WIRE = StructType([StructField("00", StringType()), StructField("source", StringType())])

PAIR_WIRE = StructType(
    [
        StructField("00", StringType()),
        StructField("01", StringType()),
        StructField("model_settings", SETTINGS_TYPE),
        StructField("source", StringType()),
        StructField("00_len", LongType()),
        StructField("01_len", LongType()),
    ]
)

CONVERSATION_WIRE = StructType(
    [
        StructField("00", StringType()),
        StructField("01", StringType()),
        StructField("02", StringType()),
        StructField("03", StringType()),
        StructField("source", StringType()),
    ]
)

PAIR_NAMES = {"00": "prompt", "01": "response", "00_len": "prompt_len", "01_len": "response_len"}
CONVERSATION_NAMES = {"00": "prompt", "01": "response", "02": "follow_up", "03": "follow_up_response"}


def _json_writer(df: DataFrame, mode: str):
    return df.write.mode(mode).option("ignoreNullFields", "false").option("encoding", "UTF-8")


def fails_path(output: str) -> str:
    """The failure sink beside an output folder: ``<output>_fails.jsonl``."""
    return output.rstrip("/") + "_fails.jsonl"


# ------------------------------------------------------------------ readers

def read_transcripts(spark: SparkSession, path: str, extra_fields: list[StructField] | None = None) -> DataFrame:
    """Transcript JSON lines with a declared schema: ``text``, ``metadata.source``.

    ``extra_fields`` (such as an id) are read as well, ahead of the
    transcript's own keys. Lines that are not JSON objects keep their raw text
    in ``_corrupt_record``.
    """
    schema = StructType(list(extra_fields or []) + TRANSCRIPT_SCHEMA.fields)
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of all files in and below ``path``, with their file: ``file_name``, ``line``."""
    return _named_lines(spark.read.option("recursiveFileLookup", "true").text(path))


def stream_lines(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """:func:`read_lines` as a stream that takes up to ``files_per_batch`` new files at a time."""
    options = {"recursiveFileLookup": "true", "maxFilesPerTrigger": files_per_batch}
    return _named_lines(spark.readStream.options(**options).text(path))


def _named_lines(files: DataFrame) -> DataFrame:
    return files.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def read_prompt_records(spark: SparkSession, path: str) -> DataFrame:
    """Prompt records written by :func:`write_prompts`: ``prompt``, ``source``."""
    df = spark.read.schema(PROMPT_WIRE).json(path)
    return df.select(F.col("`00`").alias("prompt"), "source")


def read_pairs(spark: SparkSession, path: str, settings: StructType = SETTINGS_TYPE) -> DataFrame:
    """Pair records: prompt, response, model_settings, source, prompt_len, response_len.

    ``settings`` names the model settings to read.
    """
    wire = StructType([StructField(f.name, settings if f.name == "model_settings" else f.dataType) for f in PAIR_WIRE.fields])
    df = spark.read.schema(wire).json(path)
    return df.select([F.col(f"`{f.name}`").alias(PAIR_NAMES.get(f.name, f.name)) for f in PAIR_WIRE.fields])


def read_conversations(spark: SparkSession, path: str) -> DataFrame:
    """Conversation records: prompt, response, follow_up, follow_up_response, source."""
    df = spark.read.schema(CONVERSATION_WIRE).json(path)
    return df.select(
        [F.col(f"`{f.name}`").alias(CONVERSATION_NAMES.get(f.name, f.name)) for f in CONVERSATION_WIRE.fields]
    )


def read_failures(spark: SparkSession, path: str) -> DataFrame:
    """Failure sink lines decoded back to prompts: ``file_name``, ``line``, ``prompt``."""
    return read_lines(spark, path).withColumn("prompt", J.string_literal("line"))


# ------------------------------------------------------------------ writers

def write_prompts(df: DataFrame, path: str, prompt_col: str = "prompt", source_col: str = "source") -> None:
    """Replace ``path`` with prompt records ``{"00": ..., "source": ...}``, nulls kept."""
    out = df.select(F.col(prompt_col).alias("00"), F.col(source_col).alias("source"))
    _json_writer(out, "overwrite").json(path)


def write_dialogues(df: DataFrame, path: str) -> None:
    """Replace ``path`` with dialogues of one or two exchanges; the keys of null values are left out."""
    keys = [F.col(name).alias(key) for key, name in CONVERSATION_NAMES.items()]
    df.select(*keys, "source").write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def append_pairs(df: DataFrame, path: str, mode: str = "append", by: str | None = None) -> None:
    """Append pair records (the six fields of :func:`pairsmith.operators.prepare.pair_record`).

    With ``by``, a column such as the run, records go to one folder below ``path`` for each of its values.
    """
    out = df.select(
        *[by] * bool(by),
        F.col("prompt").alias("00"),
        F.col("response").alias("01"),
        F.col("model_settings"),
        F.col("source").alias("source"),
        F.col("prompt_len").cast("bigint").alias("00_len"),
        F.col("response_len").cast("bigint").alias("01_len"),
    )
    _json_writer(out, mode).partitionBy(*[by] * bool(by)).json(path)


def append_conversations(df: DataFrame, path: str, by: str | None = None) -> None:
    """Append conversation records with keys 00, 01, 02, 03 and source; ``by`` as in :func:`append_pairs`."""
    out = df.select(
        *[by] * bool(by),
        F.col("prompt").alias("00"),
        F.col("response").alias("01"),
        F.col("follow_up").alias("02"),
        F.col("follow_up_response").alias("03"),
        F.col("source").alias("source"),
    )
    _json_writer(out, "append").partitionBy(*[by] * bool(by)).json(path)


def append_dialogues(df: DataFrame, path: str, questions_col: str = "questions", answers_col: str = "responses") -> None:
    """Append conversations of any length; their texts have the keys 00, 01, 02 and so on, in turn.

    Conversations without a question are left out.
    """
    texts = F.flatten(F.zip_with(questions_col, answers_col, lambda asked, answered: F.array(asked, answered)))
    keyed = F.transform(texts, lambda text, at: F.struct(F.format_string("%02d", at).alias("key"), text.alias("value")))
    source = F.array(F.struct(F.lit("source").alias("key"), F.col("source").alias("value")))
    lines = df.where(F.size(questions_col) > 0).select(F.to_json(F.map_from_entries(F.concat(keyed, source))).alias("value"))
    lines.write.mode("append").text(path)


def append_failures(df: DataFrame, path: str, prompt_col: str = "prompt") -> None:
    """Append each failed prompt as one line holding a JSON string literal."""
    df.select(J.to_string_literal(prompt_col).alias("value")).write.mode("append").text(path)
