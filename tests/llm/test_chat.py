"""Tests for prefix-target expansion, using synthetic conversations."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from gridorders.llm.chat import (
    _replicate_to_parts,
    expand_replies,
    parse_turns,
    trainable_text,
)
from gridorders.llm.queries import conversation_digests
from tests.llm.corpora import sort_rows, collect_sorted_tuples, with_conflicting_columns

FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<",
    "\\",
    "turn>",
    "/",
    "\n",
    "$1",
    "é😀",
    "ok ",
]


def table(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def generate_adversarial_rows(rng):
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "assistant<text>",
        "</turn>\n",
    ]
    texts = [None, "", *("".join(rng.choices(FRAGMENTS, k=n % 9)) for n in range(300))]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, 0, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(80)]
        for turn in range(rng.randint(1, 7))
    ]
    return [*rows, *rows[:9], (500, 0, "assistant", "long <turn> " * 50_000)]


def ordered_turns(rows):
    conversations = defaultdict(list)
    keyed_rows = [
        (turn is None, turn or 0, role or "", text or "", i)
        for i, turn, role, text in rows
    ]
    for *_, role, text, conv_id in sorted(keyed_rows, key=lambda row: row[:4]):
        conversations[conv_id].append((role, text))
    return conversations


def test_creates_one_example_per_reply_with_only_that_reply_trainable(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Olá"),
        ("user", "And?"),
        ("assistant", "</turn>"),
    ]
    rows = [
        (1, turn, role, text)
        for turn, (role, text) in enumerate([*messages, ("user", "Bye")])
    ]
    first_prefix = "<turn>user<text>Hi</turn>\n<turn>assistant<text>"
    second_prefix = (
        first_prefix + "Olá</turn>\n<turn>user<text>And?</turn>\n<turn>assistant<text>"
    )
    assert collect_sorted_tuples(
        expand_replies(table(spark, [*rows[::-1], (2, 0, "user", "Anyone?")]))
    ) == [
        (1, 0, 2, first_prefix + "Olá</turn>\n", len(first_prefix), 3, 2),
        (1, 1, 4, second_prefix + "<\\/turn></turn>\n", len(second_prefix), 8, 2),
    ]


@pytest.mark.parametrize("part_bytes", [1, 200, 64 << 20])
def test_examples_round_trip_with_adversarial_text(spark, chance, part_bytes):
    rows = generate_adversarial_rows(chance)
    examples_df = expand_replies(table(spark, rows), part_bytes=part_bytes)
    parsed_df = examples_df.select(
        "conv_id", parse_turns(col("formatted")), trainable_text()
    )
    actual = [
        (i, list(map(tuple, turns)), target) for i, turns, target in parsed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (conv_id, turns[:count], text)
        for conv_id, turns in ordered_turns(rows).items()
        for count, (role, text) in enumerate(turns, 1)
        if role == "assistant"
    )


def test_long_conversation_examples_are_distributed_across_partitions(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(600)
    ]
    examples_df = expand_replies(table(spark, rows), part_bytes=50_000)
    partition_ids_df = examples_df.select(
        "example", "n_turns", "n_examples", spark_partition_id()
    )
    actual = sorted(partition_ids_df.collect())
    assert [row[:3] for row in actual] == [(n, 2 * n + 2, 300) for n in range(300)]
    assert max(Counter(row[3] for row in actual).values()) < 100
    # The plan prints in reverse execution order: turns are repartitioned, replicated, then aggregated.
    plan = partition_ids_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(
        r"collect_list.*Generate explode\(sequence.*Repartition 8", plan, re.DOTALL
    )


def test_long_conversation_replication_is_balanced_across_tasks(spark):
    turns_df = spark.range(20_000, numPartitions=1).withColumn("parts", lit(326))
    partition_counts_df = (
        _replicate_to_parts(turns_df, tasks=8).groupBy(spark_partition_id()).count()
    )
    assert (
        collect_sorted_tuples(partition_counts_df, "count")
        == [(20_000 * 326 // 8,)] * 8
    )


def test_text_containing_control_strings_round_trips(spark):
    message = "\\### Assistant: </turn> ok"
    digests_df = conversation_digests(
        table(spark, [(-7, 0, "user", message), (-7, 1, "assistant", message)])
    )
    texts = f"user\n{message}\nassistant\n{message}\n", message
    turns_digest, loss_digest = (sha256(text.encode()).hexdigest() for text in texts)
    assert digests_df.first()[:5] == (-7, 2, turns_digest, len(message), loss_digest)


def test_digests_cover_every_turn_and_each_reply_once(spark, chance):
    rows = generate_adversarial_rows(chance)
    expected = []
    for conv_id, turns in ordered_turns(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    digests_df = conversation_digests(table(spark, rows))
    assert collect_sorted_tuples(digests_df, *digests_df.columns[:5]) == sort_rows(
        expected
    )


def test_empty_input_returns_no_digests(spark):
    assert conversation_digests(table(spark, [])).count() == 0
