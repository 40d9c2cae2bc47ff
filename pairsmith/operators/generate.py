"""Model calls as one Arrow-batched ``mapInArrow`` stage.

A *step* names an output column and the parts of its request: literal text
and earlier columns, concatenated with no separators unless the caller adds
them. Steps of one row run in order inside a single Python task, so a
conversation's three chained calls need no shuffle between turns, and a
failing call stops the chain for that row only: its ``error`` column is set
and its later outputs stay null. A step made of :func:`turns` alone answers a whole
list of questions, however many a row has.

Spark re-runs a plan for every action, and model calls are paid for and may
answer differently each time. :func:`store_answers` therefore writes the result
once for everything that reads it, and saves each reply before the next call,
so that neither a lost worker nor a stopped run loses answers. The
collection jobs in :mod:`pairsmith.plans.collect` all use it.
"""

from __future__ import annotations

import sys
import time
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext, cloudpickle
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructField, StructType

from pairsmith.functions.text import FOLLOW_UP_INSTRUCTION
from pairsmith.operators.replies import LINE, ReplyLog, read_log
from pairsmith.session import materialize, work_dir

Part = tuple[str, str]  # ("col", column name), ("lit", literal text) or ("turns", name of a list column)
Step = tuple[str, Sequence[Part]]

DEFAULT_SETTINGS = {"max_tokens": -1}

#: After a failed job, its other workers go on for up to two seconds before Spark ends them.
WORKERS_END_SECONDS = 3


def col(name: str) -> Part:
    return ("col", name)


def lit(text: str) -> Part:
    return ("lit", text)


def turns(name: str) -> Part:
    """The questions of a conversation: each is asked after all earlier ones, each of those followed by its new answer."""
    return ("turns", name)


def _reply_types(steps: Sequence[Step]) -> dict[str, DataType]:
    return {name: ArrayType(StringType()) if parts[0][0] == "turns" else StringType() for name, parts in steps}


def _chain(model, settings: dict, steps: Sequence[Step], concurrency: int, skip_col: str | None, log: str | None = None):
    """Build the per-partition function; the model is built once per partition.

    Only the columns that requests are made of are read; all others pass through as they are.
    With a ``log`` folder, each reply is saved there, and the columns ``_row``
    and ``_lines`` (a row's number and earlier log lines) give way to ``calls``.
    """
    made = {name: to_arrow_type(kind) for name, kind in _reply_types(steps).items()}
    read = {value for _, parts in steps for kind, value in parts if kind != "lit" and value not in made}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answer = model(dict(settings))
        pool = ThreadPoolExecutor(concurrency) if concurrency > 1 else None
        replies = ReplyLog(log, TaskContext.get().partitionId()) if log else None
        try:
            for batch in batches:
                inputs = {c: batch.column(c).to_pylist() for c in read}
                skip = batch.column(skip_col).to_pylist() if skip_col else None
                if replies:
                    numbers = batch.column("_row").to_pylist()
                    for lines in batch.column("_lines").drop_null().to_pylist():
                        for line in lines:
                            replies.add(line)

                def ask(i: int, name: str, request: str) -> tuple[str | None, str | None]:
                    """The reply and None, or None and why the call failed."""
                    if replies:
                        reply = replies.ask(numbers[i], name, answer, request)
                        text, error = reply.get("text"), reply.get("error")
                    else:
                        try:
                            text, error = answer(request), None
                        except Exception as exc:  # recorded per row, the run goes on
                            text, error = None, f"{type(exc).__name__}: {exc}"
                    return text, None if error is None else f"{name}: {error}"

                def converse(i: int, name: str, questions: list[str | None]) -> tuple[list[str], str | None]:
                    """The replies to all questions and None, or those before a failed call and why it failed."""
                    context, found = "", []
                    for number, question in enumerate(questions, 1):
                        if question is None:
                            return found, f"{name} {number}: the question is null"
                        context += question
                        text, error = ask(i, f"{name} {number}", context)
                        if error is not None:
                            return found, error
                        found.append(text)
                        context += text
                    return found, None

                def one(i: int):
                    done: dict[str, str | list[str]] = {}
                    if skip is not None and skip[i] is not None:
                        return done, None
                    for name, parts in steps:
                        pieces = [
                            value if kind == "lit" else done[value] if value in done else inputs[value][i]
                            for kind, value in parts
                        ]
                        for (_, value), piece in zip(parts, pieces):
                            if piece is None:
                                return done, f"{name}: input column {value} is null"
                        if parts[0][0] == "turns":
                            reply, error = converse(i, name, pieces[0])
                        else:
                            reply, error = ask(i, name, "".join(pieces))
                        if error is not None:
                            return done, error
                        done[name] = reply
                    return done, None

                rows = range(batch.num_rows)
                results = list(pool.map(one, rows)) if pool else [one(i) for i in rows]
                if replies:
                    batch = batch.drop_columns(["_row", "_lines"])
                for name, kind in made.items():
                    batch = batch.append_column(name, pa.array([r[0].get(name) for r in results], kind))
                batch = batch.append_column("error", pa.array([r[1] for r in results], pa.string()))
                if replies:
                    batch = batch.append_column("calls", pa.array([replies.calls.get(n, 0) for n in numbers], pa.int64()))
                yield batch
        finally:
            if pool:
                pool.shutdown()
            if replies:
                replies.close()

    return run


def run_steps(
    df: DataFrame,
    model,
    steps: Sequence[Step],
    settings: dict | None = None,
    partitions: int | None = None,
    concurrency: int = 1,
    skip_col: str | None = None,
    log: str | None = None,
) -> DataFrame:
    """Add one column per step plus ``error``; exactly one pass over the input.

    A step gives a string, or an array of strings if it is made of :func:`turns`.

    ``partitions`` spreads rows over that many tasks first (round robin, which
    Spark makes repeatable on retry), and 0 keeps the input's partitioning. It
    defaults to the larger of the cluster's task slots and
    ``spark.sql.shuffle.partitions``: model calls cost per row however few bytes a row holds,
    and a shuffle before this stage may be coalesced by adaptive execution
    into a few partitions by bytes, which an explicit count prevents. ``concurrency`` runs that many calls at once inside each task, for
    models that wait on a network. Rows where ``skip_col`` is not null (a
    reject reason, say) pass through without a call, with null outputs.
    ``log`` is for :func:`store_answers`.
    """
    names = [n for n, _ in steps]
    base = df.drop(*[c for c in names + ["error"] if c in df.columns])
    if partitions is None:
        spark = df.sparkSession
        partitions = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if partitions:
        base = base.repartition(partitions)
    schema = StructType(
        [f for f in base.schema.fields if not log or f.name not in ("_row", "_lines")]
        + [StructField(n, kind, True) for n, kind in {**_reply_types(steps), "error": StringType()}.items()]
        + [StructField("calls", LongType(), True)] * bool(log)
    )
    return base.mapInArrow(_chain(model, settings or DEFAULT_SETTINGS, steps, concurrency, skip_col, log), schema)


def store_answers(
    df: DataFrame,
    model,
    steps: Sequence[Step],
    path: str,
    settings: dict | None = None,
    run: str | None = None,
    **kw,
) -> DataFrame:
    """:func:`run_steps` written once at ``path``, with every reply saved before the next call.

    Adds ``calls``, how often the model was asked for each row, calls that a
    lost worker made included. After a loss each worker repeats the one call
    it was waiting for. Spark retries lost tasks; a job that fails all the same is
    started again as long as new replies were saved. To go on after the
    whole session was stopped, call this again with the same ``run`` folder: the
    rows and replies stored there are taken instead of ``df`` and of new calls.
    """
    spark = df.sparkSession
    run = run or work_dir(spark, "answers")
    requests = _stored_once(df.drop("_row", "_lines", "calls").withColumn("_row", F.monotonically_increasing_id()), run)
    first = requests.select("_metadata.file_path").first()
    # The stored rows name the file system that tasks have to write to.
    replies = first[0].rsplit("/requests/", 1)[0] + "/replies" if first else None
    saved, before = read_log(spark, replies) if replies else None, -1
    while True:
        lines = F.lit(None).cast(f"array<struct<{LINE.replace(' ', ':').replace(',:', ',')}>>")
        todo = requests.withColumn("_lines", lines)
        if saved is not None:
            todo = requests.join(saved.select(F.col("row").alias("_row"), F.col("lines").alias("_lines")), "_row", "left")
        log = f"{replies}/{uuid.uuid4().hex}" if replies else None
        try:
            return materialize(run_steps(todo, model, steps, settings, log=log, **kw), path)
        except (PySparkException, Py4JJavaError):
            time.sleep(WORKERS_END_SECONDS)
            saved = read_log(spark, replies) if replies else None
            now = saved.agg(F.sum(F.size("lines"))).first()[0] if saved else None
            if not now or now <= before:
                raise
            before = now


def _stored_once(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as stored in ``folder``; written only if an earlier run didn't get to the end of that."""
    spark = df.sparkSession
    try:
        spark.read.schema("done boolean").parquet(f"{folder}/requests_done")
        return spark.read.parquet(f"{folder}/requests")
    except AnalysisException:
        stored = materialize(df, f"{folder}/requests")
        spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(f"{folder}/requests_done")
        return stored


def _answer(df: DataFrame, model, step: Step, settings: dict | None, path: str | None, kw: dict) -> DataFrame:
    if path:
        return store_answers(df, model, [step], path, settings, **kw)
    return run_steps(df, model, [step], settings, **kw)


def generate_response(
    df: DataFrame, model, settings: dict | None = None, prompt_col: str = "prompt", path: str | None = None, **kw
) -> DataFrame:
    """``response = model(prompt)``, stored unchanged, plus ``error``.

    With a ``path``, the result is written there by :func:`store_answers`, which loses no reply with a worker.
    """
    return _answer(df, model, ("response", [col(prompt_col)]), settings, path, kw)


def generate_follow_up(
    df: DataFrame, model, instruction: str = FOLLOW_UP_INSTRUCTION, settings: dict | None = None, path: str | None = None, **kw
) -> DataFrame:
    """``follow_up = model(instruction + prompt + response)``, plus ``error``; ``path`` as in :func:`generate_response`."""
    return _answer(df, model, ("follow_up", [lit(instruction), col("prompt"), col("response")]), settings, path, kw)


def generate_second_answer(
    df: DataFrame, model, separator: str = "", settings: dict | None = None, path: str | None = None, **kw
) -> DataFrame:
    """``follow_up_response = model(prompt + response + follow_up)``, plus ``error``; ``path`` as in :func:`generate_response`."""
    parts = [col("prompt"), lit(separator), col("response"), lit(separator), col("follow_up")]
    return _answer(df, model, ("follow_up_response", [p for p in parts if p != ("lit", "")]), settings, path, kw)


def conversation_steps(instruction: str = FOLLOW_UP_INSTRUCTION, separator: str = "") -> list[Step]:
    """The three chained calls that grow a prompt into two exchanges."""
    second = [col("prompt"), lit(separator), col("response"), lit(separator), col("follow_up")]
    return [
        ("response", [col("prompt")]),
        ("follow_up", [lit(instruction), col("prompt"), col("response")]),
        ("follow_up_response", [p for p in second if p != ("lit", "")]),
    ]


def converse(df: DataFrame, model, instruction: str = FOLLOW_UP_INSTRUCTION, separator: str = "", **kw) -> DataFrame:
    """Answer, ask a follow-up, answer again; the chain stops at the first failing call."""
    return run_steps(df, model, conversation_steps(instruction, separator), **kw)


def split_failures(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(succeeded, failed)`` from one materialized result with an ``error`` column."""
    ok = results.where(F.col("error").isNull()).drop("error")
    failed = results.where(F.col("error").isNotNull())
    return ok, failed


# Executors must not need this package installed: ship the runner by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
