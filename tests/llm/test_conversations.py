"""The prefix trie and the repair of conversations, and fingerprints, against brute-force versions.

All conversations and texts here are made up for the tests.
"""

import hashlib
import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from skylane.llm import fingerprints, prefixtrie, structure, textarrays
from skylane.llm.turns import numbered

rng = random.Random(11)
SCHEMA = "conv_id long, turn long, role string, text string, pos string, node string"


def conversations(n):
    rows = []
    for c in range(n):
        start = rng.randrange(3)
        for t in range(rng.randrange(1, 7)):
            text = f"text {start if t < 3 else rng.randrange(4)} of {t}" + rng.choice(["", ".", "?"]) * (t > 2)
            rows.append((c * 3, t, "assistant" if t % 2 else "user", text, "x", None))
    odd = [(100, None, None, None, "x", "y"), (100, None, None, None, "x", "y"), (100, 5, "user", "", None, None), (None, 1, "user", "lost", "x", "y"),
           (101, 2, "system", " \t\x0b", "x", "y"), (102, 0, "Ünknown", "é" * 3000 + "!", "x", "y"), (102, 0, "user", "tie.", "x", "y")]
    return rows + odd


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(conversations(30), SCHEMA).repartition(3).cache()


def sequences(turns):
    found = defaultdict(list)
    for r in turns.where("conv_id IS NOT NULL").collect():
        found[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    return {c: [(role, text) for _, _, role, text in sorted(rows)] for c, rows in found.items()}


def trie(seqs):
    members, kids, totals = defaultdict(list), defaultdict(set), {}
    for c, s in seqs.items():
        for d in range(len(s) + 1):
            members[tuple(s[:d])].append(c)
    for node in members:
        if node:
            kids[node[:-1]].add(node)
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(totals[k][0] for k in kids[node]) or 1, saved + sum(totals[k][1] for k in kids[node]))
    for node, m in members.items():
        ends = ",".join(str(c) for c in sorted(m) if len(seqs[c]) == len(node))
        yield (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(kids[node]), *totals[node],
               hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("stretch", [1024, 2])    # 2: long conversations, cut into stretches on several levels
def test_prefix_trie_equals_brute_force(spark, turns, monkeypatch, stretch):
    monkeypatch.setattr(prefixtrie, "STRETCH", stretch)
    monkeypatch.setattr(prefixtrie, "IDS", 8)
    silent = spark.createDataFrame([(7,), (9,), (0,), (None,)], "conv_id long")
    got = [tuple(r) for r in prefixtrie.prefix_trie(turns, silent).collect()]
    assert sorted(got, key=repr) == sorted(trie({7: [], 9: [], **sequences(turns)}), key=repr)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefixtrie.prefix_trie(none).count() == 0
    assert structure.repair(none).count() == 0
    only = spark.createDataFrame([(4,)], "conv_id long")
    empty = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in prefixtrie.prefix_trie(none, only).collect()] == [(4, 0, None, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest())]
    assert [tuple(r) for r in structure.repair(none, only).collect()] == [(4, 0, 0, 0, 0, 0, 0, "", empty)]
    assert fingerprints_of(spark, []) == []


def test_places_of_turns(spark):
    rows = [(1, t) for t in [None, None, -5000, 3, 3, 5000, 5001]]
    turns = spark.createDataFrame([(c, t, "user", "") for c, t in rows], "conv_id long, turn long, role string, text string")
    got = sorted((r.pos, r.turn) for r in numbered(turns).collect())
    assert got == list(enumerate([t for _, t in rows], 1))


# ---- repair -------------------------------------------------------------------------

def sound(initials):
    rest = initials[1:] if initials[:1] == "s" else initials
    return initials == "" or bool(rest) and rest == "ua" * (len(rest) // 2)


def every_way(turns):
    """Cost and letters of all ways to edit, with up to two inserts at each place, that end in a sound conversation."""
    inserts = [(5 * n, "I" * n, roles) for n in range(3) for roles in map("".join, itertools.product("ua", repeat=n))]
    options = [inserts]
    for role, fault in turns:
        extra = 5 if fault == "t" else 0
        keep = [] if fault == "x" else [(extra, "K", role), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
        options += [[(2, "D", ""), *keep], inserts]
    for way in itertools.product(*options):
        if sound("".join(w[2] for w in way)):
            yield sum(w[0] for w in way), "".join(w[1] for w in way)


def test_cheapest_edits_equal_all_ways():
    kinds = [r + f for r in "sua-" for f in ".tx"]
    cases = ["", *kinds, *(a + b for a in kinds for b in kinds), "u.a.u.", "a.a.u.", "utut", "a.s.u."]
    for turns in cases:
        pairs = [(turns[i], turns[i + 1]) for i in range(0, len(turns), 2)]
        assert structure.cheapest_edits(turns) == min(every_way(pairs)), turns


def test_a_long_conversation_keeps_its_sound_turns():
    assert structure.cheapest_edits("u.a." * 1500 + "a." + "u.a." * 1500) == (2, "K" * 2999 + "D" + "K" * 3001)


def test_repair_counts_faults_and_writes_the_result(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "user", "Hi."), (1, 5, "user", " "),
            (2, 0, "user", "One."), (2, 1, "assistant", "cut of"), (3, None, None, None), (None, 1, "user", "lost.")]
    got = {r.conv_id: r for r in structure.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1])[1:] == (2, 1, 1, 0, 3, 5, "KKDRD", sha("system:Be kind.\nuser:Hello?\nassistant:Hi."))
    assert tuple(got[2])[1:] == (0, 0, 0, 1, 0, 4, "DD", sha(""))
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 2, "D", sha("")) and len(got) == 3


# ---- fingerprints -----------------------------------------------------------------------

def fingerprints_of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("f", fingerprints.fingerprint("text"))
    return [r.f for r in sorted(rows.collect())]


def test_digest_equals_counting_triplets_one_by_one(monkeypatch):
    monkeypatch.setattr(fingerprints, "PIECE", 100)      # so that texts run over several pieces
    texts = ["", "a", "naïve café " * 40, "x" * 700, *("".join(rng.choices("abcde \n", k=rng.randrange(300))) for _ in range(30))]
    block, = textarrays.blocks(pa.array(texts))
    for text, counts in zip(texts, fingerprints.bucket_counts(block)):
        data, want = text.encode(), np.zeros(256, int)
        for i in range(len(data)):
            key = 0
            for at in (i, i + 5, i + 11):
                key = key << 8 | (data[at] if at < len(data) else 0)
            want[int(textarrays.mix(np.array([key], np.uint64))[0]) % 256] += 1
        assert (counts == want).all()


def test_edited_texts_stay_alike_and_others_do_not(spark):
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(20, 900))) for _ in range(60)]
    edited = [t[:len(t) * 3 // 4] + o[:len(t) // 4] for t, o in zip(texts, texts[1:] + texts[:1])]
    rows = spark.createDataFrame(list(zip(texts, edited, texts[1:] + texts[:1])), "a string, b string, c string")
    prints = rows.select(*[fingerprints.fingerprint(c).alias(c) for c in "abc"])
    got = prints.select(fingerprints.likeness("a", "a"), fingerprints.likeness("a", "b"), fingerprints.likeness("a", "c")).collect()
    same, near, far = np.array(got).T
    assert (same == 1).all() and near.min() > 0.3 > np.quantile(far, 0.95) and (near > far).all() and (far >= 0).all()


def test_odd_texts_have_fingerprints(spark):
    found = fingerprints_of(spark, [None, "", "a", "a", "b", "é" * 1_500_000])
    assert found[0] == found[1] and found[2] == found[3] != found[4] and len(set(map(len, found))) == 1
    pairs = spark.createDataFrame([(found[0], found[5]), (found[2], None)], "a string, b string")
    assert [r[0] for r in pairs.select(fingerprints.likeness("a", "b")).collect()] == [0.0, None]
