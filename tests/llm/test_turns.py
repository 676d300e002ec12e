"""Conversation repair against a search of all edits; the chat turns are made up for the test."""

import hashlib
import heapq
import random
import re

from ledgerlake.llm.turns import Repair, apply_repairs, find_repairs, transcript_hashes

TURNS = "turn long, conv_id long, audit int, role string, text string"
PROPER = re.compile("(s?(ua)+)?")
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)


def cheapest(turns):
    """The least cost, then the first letters, of all edits in order of cost (Dijkstra's search)."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(turns) and PROPER.fullmatch(roles):
            return cost, audit
        state = (i, roles[-1:], len(roles) > 0)
        if (state, audit) in seen or len(audit) > len(turns) + 4:
            continue
        seen.add((state, audit))
        after = lambda x: re.fullmatch("s?(ua)*u?", roles + x)
        for x in "ua":
            if after(x):
                heapq.heappush(heap, (cost + 2, audit + "I", i, roles + x))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles))
            if fault < DUPLICATE:
                if initial and after(initial):
                    heapq.heappush(heap, (cost + (fault == TRUNCATED), audit + "K", i + 1, roles + initial))
                for x in "ua":
                    if after(x):
                        heapq.heappush(heap, (cost + 2 + (fault == TRUNCATED), audit + "R", i + 1, roles + x))


def test_costs_and_letters_equal_a_search():
    draw = random.Random(1)
    for _ in range(400):
        turns = [(draw.choice("ssuuuuaaaax"), draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(draw.randint(0, 6))]
        repair = Repair()
        for turn in reversed(turns):
            repair.add(*turn)
        assert repair.result() == cheapest(turns), turns


def test_long_conversations_are_settled_in_stretches():
    turns = [("u", 0), ("a", 0)] * 40 + [("a", 1)] + [("u", 0), ("a", 0)] * 40
    repair = Repair()
    for turn in reversed(turns):
        repair.add(*turn)
    assert repair.result() == (3, "K" * 80 + "D" + "K" * 80) == cheapest(turns)
    for _ in range(20_000):
        repair.add("a", 0)
        repair.add("u", 0)
    assert repair.result() == (3, "K" * 40_080 + "D" + "K" * 80)


CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello!"), (2, "assistant", "Good day.")],
    2: [(0, "user", "One?"), (0, "user", "One?"), (5, "assistant", "Two"), (6, "assistant", " \n")],
    3: [(None, None, None), (3, "tool", "x."), (4, "", "y.")],
    4: [(7, "assistant", "z. \t")],
    None: [(1, "user", "u."), (2, "assistant", "é" * 200_000 + "!")],
}
FOUND = {  # gaps, blank, duplicate, truncated, illegal, cost, audit, transcript
    1: (0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hello!\nassistant:Good day."),
    2: (4, 1, 1, 1, 2, 7, "KDKD", "user:One?\nassistant:Two"),
    3: (0, 1, 0, 0, 2, 7, "DRR", "user:x.\nassistant:y."),
    4: (0, 0, 0, 0, 0, 2, "IK", "user:\nassistant:z. \t"),
    None: (0, 0, 0, 0, 0, 0, "KK", "user:u.\nassistant:" + "é" * 200_000 + "!"),
}


def test_faults_repairs_and_transcripts(spark):
    rows = [(turn, chat, 1, role, text) for chat, turns in CHATS.items() for turn, role, text in turns]
    df = spark.createDataFrame(random.Random(0).sample(rows, len(rows)), TURNS)
    repairs = find_repairs(df)
    hashes = {r["conv_id"]: r["sha256"] for r in transcript_hashes(apply_repairs(df, repairs)).collect()}
    found = {r["conv_id"]: (*tuple(r)[1:], hashes[r["conv_id"]]) for r in repairs.collect()}
    assert found == {k: (*v[:-1], hashlib.sha256(v[-1].encode()).hexdigest()) for k, v in FOUND.items()}


def test_empty_table_and_nothing_left(spark):
    df = spark.createDataFrame([(1, 9, 1, "user", "")], TURNS)
    assert find_repairs(df).collect()[0]["audit"] == "D"
    assert apply_repairs(df, find_repairs(df)).count() == 0
    none = df.where("false")
    assert find_repairs(none).count() == transcript_hashes(apply_repairs(none, find_repairs(none))).count() == 0
