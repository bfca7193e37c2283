import random
import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from termweave.llm import queries
from termweave.llm.chat import format_chats
from termweave.llm.turn_automaton import RepairCosts
from tests.llm.samples import index_by_id, read_sample_rows, table
from tests.support import sample_dir

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"
VALID_ROLE_SEQUENCE = re.compile("s?(ua(t+a)*)+")


def get_role_initials(roles):
    return "".join(role[0] for role in roles)


def format_message(role, text=""):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def brute_force_min_repair_cost(roles, costs):
    """Return the minimum cost over all role assignments. The roles of adjacent turns determine the repair between them."""
    n_insertions = {
        "^s": 0,
        "^u": 0,
        "^a": 1,
        "su": 0,
        "sa": 1,
        "ua": 0,
        "au": 0,
        "uu": 1,
        "aa": 1,
    }
    totals = []
    for assignment in product(*("sua" if role == "system" else "ua" for role in roles)):
        total = costs.insert * "aus".index(assignment[-1])
        for role, previous, current in zip(roles, ("^", *assignment), assignment):
            total += (
                costs.guess if role is None else costs.relabel * (role[0] != current)
            )
            insertion_cost = costs.insert * n_insertions.get(previous + current, 99)
            total += (
                min(insertion_cost, costs.merge)
                if previous == current
                else insertion_cost
            )
        totals.append(total)
    return min(totals)


@pytest.mark.parametrize(
    "costs",
    [
        RepairCosts(),
        RepairCosts(merge=5, insert=3, relabel=1),
        RepairCosts(merge=4, insert=1, relabel=9),
    ],
)
def test_repair_is_valid_and_has_minimum_cost(spark, costs):
    role_sequences = [
        roles
        for n in range(1, 6)
        for roles in product(["system", "user", "assistant", None], repeat=n)
    ]
    rows = [
        (i, turn, role, f"<{turn}>")
        for i, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    for i, row in index_by_id(
        format_chats(table(spark, rows, TURNS_SCHEMA), costs)
    ).items():
        assert VALID_ROLE_SEQUENCE.fullmatch(get_role_initials(row.roles))
        assert re.findall(r"<\|im_start\|>(\w+)", row.text) == row.roles
        assert re.findall(r"<(\d)>", row.text) == list(
            map(str, range(len(role_sequences[i])))
        )
        assert row.cost == brute_force_min_repair_cost(role_sequences[i], costs)


def test_formats_edge_case_rows(spark):
    # These turns are synthetic test data.
    rows = [
        (1, 0, " Human", "b"),
        (1, 0, " Human", "a"),
        (1, 0, " Human", "a"),
        (1, 7, "gpt", "😀" * 50_000),
        (1, None, "tool", None),
        (None, 0, "assistant", "<|im_end|>"),
    ]
    turns = table(spark, rows, TURNS_SCHEMA).withColumns(
        {"key": F.lit(1), "part": F.lit("mine")}
    )
    actual = index_by_id(format_chats(turns))
    expected = (
        format_message("user", "a\n\nb")
        + format_message("assistant", "😀" * 50_000)
        + format_message("tool")
        + format_message("assistant")
    )
    assert actual[1].text == expected
    assert [expected[start:stop] for start, stop in actual[1].assistant_spans] == [
        "😀" * 50_000
    ]
    assert (
        actual[1].n_turns,
        actual[1].n_merged,
        actual[1].n_inserted,
        actual[1].has_marker,
    ) == (4, 1, 1, False)
    assert (actual[None].roles, actual[None].has_marker) == (
        ["user", "assistant"],
        True,
    )
    assert format_chats(turns.limit(0)).collect() == []


def test_split_conversations_concatenate_to_minimum_cost_repair(spark):
    rng = random.Random(7)
    turn_counts = {None: 150, 1: 5, 2: 4, 3: 17}
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None]
    turns = table(
        spark,
        [
            (i, t, rng.choice(roles), f"<{t}>")
            for i, n in turn_counts.items()
            for t in range(n)
        ],
        TURNS_SCHEMA,
    )
    parts = defaultdict(list)
    for row in format_chats(turns, part_turns=4).orderBy("part").collect():
        assert row.n_turns <= 4
        parts[row.conv_id].append(row)
    for conv_id, unsplit in index_by_id(format_chats(turns)).items():
        text = "".join(row.text for row in parts[conv_id])
        messages = re.findall(r"<\|im_start\|>(\w+)\n([^|]*)<\|im_end\|>\n", text)
        assert "".join(format_message(*message) for message in messages) == text
        assert VALID_ROLE_SEQUENCE.fullmatch(
            get_role_initials(role for role, _ in messages)
        )
        assert re.findall(r"<(\d+)>", text) == list(
            map(str, range(turn_counts[conv_id]))
        )
        assert sum(row.cost for row in parts[conv_id]) == unsplit.cost


def test_query_on_sample_data(spark):
    conversations = defaultdict(list)
    for turn in sorted(
        read_sample_rows("conversations"), key=lambda turn: turn["turn"]
    ):
        conversations[turn["conv_id"]].append(turn)
    actual = index_by_id(queries.chat_formatting(spark, sample_dir("sf0.01")))
    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        assert actual[conv_id].cost == brute_force_min_repair_cost(
            [turn["role"] for turn in turns], RepairCosts()
        )
        assert all(turn["text"] in actual[conv_id].text for turn in turns)
