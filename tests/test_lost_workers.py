"""Replies outlive the workers that asked for them: calls are counted while workers are killed."""

import os
import signal
from collections import Counter

import pytest

from pairsmith.models import DigestModel
from pairsmith.operators import generate as G
from pairsmith.plans import collect as C
from pairsmith.session import work_dir
from pairsmith.sources import jsonl


class KillingModel:
    """Answers like the digest model, logs each request, and kills its own worker during the given calls."""

    def __init__(self, folder, kill_at=()):
        self.folder, self.kill_at = str(folder), set(kill_at)

    def __call__(self, settings):
        answer, folder, kill_at = DigestModel()(settings), self.folder, self.kill_at

        def logged(text):
            with open(f"{folder}/calls", "a", encoding="utf-8") as f:
                f.write(text + "\n")
            for name in kill_at & {text}:
                try:
                    os.mkdir(f"{folder}/{name}")  # only once
                except FileExistsError:
                    continue
                os.kill(os.getpid(), signal.SIGKILL)
            return answer(text)

        return logged


def calls(folder) -> Counter:
    with open(f"{folder}/calls", encoding="utf-8") as f:
        return Counter(f.read().split("\n")[:-1])


def prompts(spark, n):
    return spark.createDataFrame([(i, f"p{i}", "s") for i in range(n)], "prompt_id bigint, prompt string, source string")


def test_killed_workers_repeat_only_the_call_they_waited_for(spark, tmp_path):
    model, n, workers = KillingModel(tmp_path, ["p150", "p555", "p990"]), 1000, 4
    done = C.collect_prompt_table(prompts(spark, n), model, work_dir(spark, "killed") + "/pairs", partitions=workers)
    rows = {r["prompt"]: r for r in done.records.collect()}
    assert {p: r["response"] for p, r in rows.items()} == {f"p{i}": DigestModel()({})(f"p{i}") for i in range(n)}
    made = calls(tmp_path)
    assert n + 3 <= made.total() <= n + 3 * workers
    assert {p: r["calls"] for p, r in rows.items()} == made
    assert jsonl.read_pairs(spark, done.output).count() == n


def test_a_run_started_again_makes_no_new_call_for_a_saved_reply(spark, tmp_path):
    run, model = work_dir(spark, "stopped"), KillingModel(tmp_path)
    G.store_answers(prompts(spark, 40), model, G.conversation_steps(), run + "/first", run=run)
    again = G.store_answers(prompts(spark, 40), model, G.conversation_steps(), run + "/again", run=run)
    assert again.where("follow_up_response IS NOT NULL AND calls = 3").count() == 40
    assert calls(tmp_path).total() == 120


def test_a_model_that_cannot_be_built_ends_the_run(spark):
    def broken(settings):
        raise RuntimeError("no such model")

    with pytest.raises(Exception, match="no such model"):
        G.generate_response(prompts(spark, 3), broken, path=work_dir(spark, "broken") + "/results")
