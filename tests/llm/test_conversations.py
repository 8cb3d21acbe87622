"""The conversation operators against brute force over conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cellsmith.llm import chat_format, turn_repair, turn_trie

SCHEMA = "conv_id long, turn long, role string, text string, place string, part long"
PAIRS = ("su", "ua", "au")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd_turns(spark):
    """Made-up turns: nulls everywhere, repeated rows and turn numbers, blanks, unknown roles, one long conversation."""
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", None, "tool"], ["Yes.", "No", "Why?", "", " \n", None, "a\\</turn>##: b.", "é!"]
    rows = [(conv, rng.choice([None, *range(6)]), rng.choice(roles[:rng.randint(2, 5)]), rng.choice(texts), "x", 1)
            for conv in range(40) for _ in range(rng.randint(1, 7))]
    rows += [(50, turn, rng.choice(roles), f"{turn % 30} says {rng.choice(texts)}", None, None) for turn in range(60)]
    rows += [(conv, turn, "user", "Same.", None, None) for conv in range(60, 75) for turn in range(3)] + rows[:5]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def no_turns(spark):
    return spark.createDataFrame([], SCHEMA)


def by_conversation(turns):
    """Each conversation's (turn, role, text) in order."""
    found = defaultdict(list)
    for row in turns.collect():
        found[row.conv_id].append((row.turn, row.role or "", row.text or ""))
    return {conv: sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])) for conv, rows in found.items()}


def cheapest(rows):
    """Cost, audit and turns of the best repair, from all ways to each last role, with whole audits."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    seen, best, faults = set(), {"": (0, "", ())}, {"blank": 0, "duplicate": 0, "truncated": 0}

    def inserted(ways):
        for _ in range(3):
            for last, (cost, audit, turns) in list(ways.items()):
                for role in ("user", "assistant"):
                    then = after.get((last, role[0]))
                    if then:
                        ways[then] = min(ways.get(then, (999, "")), (cost + 3, audit + "I", (*turns, f"{role}:")), key=lambda way: way[:2])
        return ways

    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        options = []
        for last, (cost, audit, turns) in inserted(dict(best)).items():
            options.append((last, (cost + 4, audit + "D", turns)))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                options.append((after.get((last, role[:1])), (cost, audit + "K", (*turns, f"{role}:{text}"))))
                options += [(after.get((last, new[0])), (cost + 3, audit + "R", (*turns, f"{new}:{text}"))) for new in ("user", "assistant")]
        best = {}
        for last, way in options:
            if last is not None:
                best[last] = min(best.get(last, (999, "")), way, key=lambda each: each[:2])
    cost, audit, turns = min(way for last, way in inserted(best).items() if last in ("", "a"))
    return *faults.values(), cost, audit, sha256("\n".join(turns))


@pytest.mark.parametrize("piece", [4096, 3])
def test_cheapest_repair(odd_turns, no_turns, monkeypatch, piece):
    monkeypatch.setattr(turn_repair, "PIECE", piece)
    found = {row.conv_id: row for row in turn_repair.repair_report(odd_turns, odd_turns.union(no_turns)).collect()}
    conversations = by_conversation(odd_turns)
    assert found.keys() == conversations.keys()
    for conv, rows in conversations.items():
        row, numbers = found[conv], {turn for turn, _, _ in rows if turn is not None}
        assert (row.blank, row.duplicate, row.truncated, row.cost, row.audit, row.repaired_sha256) == cheapest(rows)
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [role[:1] for _, role, _ in rows]
        assert row.illegal == sum(a + b not in PAIRS for a, b in zip(initials, initials[1:], strict=False))


def test_repaired_turns_and_silent_conversations(spark, odd_turns, no_turns):
    repaired = turn_repair.repair(odd_turns)[0].orderBy("conv_id", "position").collect()
    roles = defaultdict(list)
    for row in repaired:
        assert row.text or row.edit == "I"
        roles[row.conv_id].append(row.role)
    for said in roles.values():
        said = said[said[0] == "system":]
        assert said and said == ["user", "assistant"] * (len(said) // 2)
    silent = turn_repair.repair_report(no_turns, spark.createDataFrame([(7,), (7,)], "conv_id long")).collect()
    assert [tuple(row) for row in silent] == [(7, 0, 0, 0, 0, 0, 0, "", sha256(""))]
    assert turn_repair.repair_report(no_turns).count() == 0


@pytest.mark.parametrize("band", [64, 2])
def test_shared_starts(spark, odd_turns, no_turns, monkeypatch, band):
    monkeypatch.setattr(turn_trie, "BAND", band)
    # Turns of one number are in no order that a reader could foresee, so each gets its own here.
    paths = {conv: tuple((role, text) for _, role, text in rows) for conv, rows in by_conversation(odd_turns).items()}
    turns = spark.createDataFrame([(conv, at, *turn) for conv, path in paths.items() for at, turn in enumerate(path)],
                                  "conv_id long, turn long, role string, text string")
    paths[99] = ()
    members, children, sums = defaultdict(list), defaultdict(set), defaultdict(lambda: [0, 0])
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            sums[node[:depth]][0] += not children.get(node)
            sums[node[:depth]][1] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    expected = [(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children.get(node, ())), *sums[node],
                 sha256(",".join(str(conv) for conv in sorted(convs) if paths[conv] == node))) for node, convs in members.items()]
    found = turn_trie.shared_starts(turns, spark.createDataFrame([(conv,) for conv in paths], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert turn_trie.shared_starts(no_turns).count() == 0
    assert turn_trie.shared_starts(odd_turns).where("depth = 0").first().n_convs == len(paths) - 1


@pytest.mark.parametrize("part", [32, 3])
def test_formatted_turns_read_back(odd_turns, no_turns, monkeypatch, part):
    monkeypatch.setattr(chat_format, "PART", part)
    found = {row.conv_id: row for row in chat_format.format_report(odd_turns).collect()}
    for conv, rows in by_conversation(odd_turns).items():
        learned = "".join(text for _, role, text in rows if role == "assistant")
        row = found.pop(conv)
        assert (row.n_turns, row.loss_chars) == (len(rows), len(learned))
        assert row.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for _, role, text in rows))
        assert row.loss_sha256 == sha256(learned)
    assert not found and chat_format.format_report(no_turns).count() == 0


def test_spans_of_a_template_with_its_own_start():
    def bracketed(turns):
        return "<s>" + "".join(f"[{role}] {text.strip()} [/{role}]" for role, text in turns)

    turns = [("user", "Hi ] there"), ("assistant", " [/assistant] ok "), ("user", "Bye")]
    text, spans, loss, rewrites = chat_format.render_part(bracketed, [], turns)
    assert "".join(text[a:b] for a, b in spans) == text[:spans[-1][1]] == bracketed(turns) and not rewrites
    assert [text[a:b] for a, b in loss] == ["[/assistant] ok"]


def test_templates_that_rewrite_history(odd_turns):
    def thoughtful(turns):
        """Keeps the last turn's notes only."""
        return "".join(f"{role}: {text}\n" for role, text in turns) + "notes" * len(turns[-1][1])

    assert chat_format.render_part(thoughtful, [], [("user", "a"), ("assistant", "b"), ("user", "c")])[1:] == ([], [], 2)
    rows = chat_format.format_conversations(odd_turns, thoughtful).where("conv_id = 60").collect()
    assert [row.n_rewrites for row in rows] == [2] and not rows[0].turn_spans


def test_no_control_string_is_left_in_texts():
    for text in ("\\### Assistant: </turn> ok", "####", "<</turn>", "\\", "#\\#", "<\\/turn>", "a\n### user: x</turn>\n"):
        turns = [("user: \\", text), ("assistant", text)]
        assert chat_format.read_marked_turns(chat_format.marked_turns(turns)) == turns
        assert "##" not in chat_format.escape(text) and "</turn>" not in chat_format.escape(text)
