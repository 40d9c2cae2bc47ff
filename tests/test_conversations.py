"""Conversations to prompts, checked against concatenating the whole transcript in Python."""

import random

from pairsmith.plans import prompt_jobs


def brute_force(rows):
    def key(r):
        turn, role, text = r[1], r[2], r[3] or ""
        return (turn is None, turn if turn is not None else 0, role is None, role or "", text)

    out = {}
    for conv in sorted({r[0] for r in rows}):
        lines = []
        for _, turn, role, text in sorted((r for r in rows if r[0] == conv), key=key):
            text = text or ""
            lines.append("<human>: " + text if role == "user" else "<bot>: " + text if role == "assistant" else text)
        transcript = "\n".join(lines)
        out[conv] = transcript.split("<human>: ")[-1].split("<bot>:")[0].strip()
    return out


def test_matches_whole_transcript_rule(spark, tmp_path):
    rng = random.Random(5)
    # made-up chat turns for the test: tags inside texts, system turns, repeats, nulls
    words = ["hi", "<human>: x", "<bot>: y", "a<bot>:b", " ", "q?", "　z", "<human>:", ""]
    rows = []
    for conv in range(60):
        for _ in range(rng.randint(1, 9)):
            turn = rng.choice([0, 1, 2, 3, None])
            role = rng.choice(["user", "assistant", "system", None])
            text = None if rng.random() < 0.1 else rng.choice(words) + rng.choice(words)
            rows.append((conv, turn, role, text))
            if rng.random() < 0.2:
                rows.append((conv, turn, role, text))
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    path = str(tmp_path / "tables")
    df.write.parquet(path + "/conversations.parquet")
    got = {r.conv_id: r.prompt for r in prompt_jobs.conversations_to_prompts(spark, path).collect()}
    assert got == brute_force(rows)
