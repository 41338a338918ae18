"""Corpus operators against brute-force versions over small rows made up here, odd ones included."""

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skylane.llm import (bpe, decontamination, jaccard, language, linededup, quality, sharding, textarrays, tokenfiles,
                         toolcalls, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(400)]


def words(n):
    return [rng.choice(VOCABULARY) for _ in range(n)]


def prose(n):
    w = words(n)
    return "".join(x + ("\n" if i % 9 == 8 else " ") for i, x in enumerate(w))


BASE = words(120)


def edited(k):
    w = list(BASE)
    for _ in range(k):
        w[rng.randrange(len(w))] = rng.choice(VOCABULARY)
    return " ".join(w)


TEXTS = [None, "", " \n\t ", "one", "One", "two words", "TWO words", prose(60), prose(5000), "x" * 30_000, "a b c " * 400,
         *[edited(k % 5) for k in range(40)], "é́   ß\x00 \x85", "1 2 3 ## || <>", "line\nline\nline\n\n", "\n"]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids in mixed order, a repeated text, and columns named like the operators' own."""
    rows = [(i * 7 % 101, t, "en", "_", 1) for i, t in enumerate([*TEXTS, TEXTS[7]])]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, _cuts string, n long").repartition(3).cache()


def by_id(df, *cols):
    return {r["doc_id"]: tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()}


def texts(docs):
    return by_id(docs, "text")


def shingles(text, n):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


@pytest.mark.parametrize("percent, n", [(90, 3), (80, 5)])
def test_similar_groups_equal_brute_force(docs, percent, n):
    sets = {i: shingles(t, n) for i, t in texts(docs).items()}
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            lo, hi = sorted((label[a], label[b]))
            label = {i: lo if x == hi else x for i, x in label.items()}
    got = by_id(jaccard.similar_groups(docs, percent=percent, words=n), "n_shingles", "component_id")
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}
    assert len(set(label.values())) < len(label) - 5


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = by_id(jaccard.similar_groups(docs), "component_id")
    monkeypatch.setattr(jaccard, "UNIT", 4)
    assert by_id(jaccard.similar_groups(docs), "component_id") == whole


def test_long_lists_are_compared_in_blocks(docs, monkeypatch):
    whole = by_id(jaccard.similar_groups(docs), "component_id")
    monkeypatch.setattr(jaccard, "LIST", 4)
    monkeypatch.setattr(jaccard, "PILE", 10)
    assert by_id(jaccard.similar_groups(docs), "component_id") == whole


def test_texts_that_share_a_phrase_form_no_group(spark):
    r = random.Random(8)
    parts = [[f"w{r.randrange(10 ** 6)}" for _ in range(60)] for _ in range(41)]
    rows = [(i, " ".join(a + b)) for i, (a, b) in enumerate(itertools.pairwise(parts))]
    sets = jaccard.signatures(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", 90, 3)
    assert jaccard.candidates(sets, 90).isEmpty()


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    r = np.random.default_rng(3)
    shared = r.integers(0, 1 << 54, 120)
    sets = [np.unique(np.concatenate((shared, r.integers(0, 1 << 54, k)))) for k in (5, 40, 300)]
    words, begin = jaccard.sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    assert list(np.diff(begin)) == [2, 4, 8]
    short = [np.bitwise_xor.reduce(words[lo:hi].reshape(-1, 2), axis=0) for lo, hi in itertools.pairwise(begin)]
    for a, b in itertools.combinations(range(3), 2):
        assert 0 < np.bitwise_count(short[a] ^ short[b]).sum() <= len(np.setxor1d(sets[a], sets[b]))


def test_corpus_keeps_one_of_documents_that_differ_in_a_phrase(spark):
    phrase = BASE[:60] + ["v", "w", "x", "y", "z"] + BASE[65:]
    rows = [(1, " ".join(BASE)), (2, " ".join(phrase)), (3, " ".join(words(120)))]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(by_id(kept, "text")) == [1, 3]


def test_quality_counts_equal_brute_force(docs):
    got = by_id(quality.measure(docs), *quality.MEASURES[:6])
    for i, t in texts(docs).items():
        w = WORD.findall(t or "")
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        seen = Counter(tuple(w[j:j + 3]) for j in range(len(w) - 2))
        covered = {j + k for j in range(len(w) - 2) if seen[tuple(w[j:j + 3])] > 1 for k in range(3)}
        assert got[i] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)),
                          len(covered), len(lines))


def test_quality_ablation_counts_what_each_rule_rejects_alone(docs):
    rows = quality.ledger(quality.measure(docs)).cache()
    failed = [r.failures for r in rows.collect()]
    for r in quality.ablation(rows).collect():
        bit, mask = quality.mask((r.rule,)), quality.mask(quality.POLICIES[r.policy])
        assert r.failed == sum(bool(f & bit) for f in failed)
        assert r.rejected_alone == sum(f & mask == bit for f in failed)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_tokens_equal_the_tokenizer(docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = bpe.Encoder(path)
    got = by_id(bpe.encode_and_decode(docs, path), "ids", "decoded")
    for i, t in texts(docs).items():
        ids = encoder.tokenizer.encode(t or "", add_special_tokens=False).ids
        assert got[i] == (ids, encoder.tokenizer.decode(ids, skip_special_tokens=False))
    monkeypatch.setattr(bpe, "CHUNK_BITS", 2)   # cuts everywhere, also within words and characters
    monkeypatch.setattr(bpe, "WORD_CACHE", 300)
    monkeypatch.setattr(bpe.cuts, "__defaults__", (2,))
    for block in textarrays.blocks(pa.array([t or "" for t in TEXTS]), 5000):
        for ids, t in zip(encoder.encode(block), TEXTS[block.first:]):
            assert np.frombuffer(ids, "<i4").tolist() == encoder.tokenizer.encode(t or "", add_special_tokens=False).ids
    with pytest.raises(ValueError):
        bpe.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_shards_are_even_and_slots_gapless(docs):
    rows = sharding.shard_by_size(docs.where("length(text) < 3000 OR text IS NULL"), 4, "_cuts").toPandas()
    known = texts(docs)
    for r in rows.itertuples():
        raw = (known[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + sharding.OVERHEAD, zlib.crc32(raw))
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_passages_stay_in_their_first_document_only(spark):
    passage = "\n".join(" ".join(words(12)) for _ in range(5))
    own = [" ".join(words(40)) for _ in range(8)]
    short = " ".join(words(8))
    rows = [(i, f"{short}\n{own[i]}\n{passage}\n{own[i]} end") for i in range(6)] + [
        (6, own[6]), (7, f"{own[7]}\n{short}"), (8, own[6]), (9, None), (10, ""), (11, "\n\n")]
    got = by_id(linededup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")), "text")
    expected = dict(rows) | {i: f"{short}\n{own[i]}\n{own[i]} end" for i in range(1, 6)} | {8: ""}
    assert got == expected


def test_passages_are_found_whose_lines_stood_alone_before(spark):
    lines = [" ".join(words(12)) for _ in range(3)]
    own = [" ".join(words(40)) for _ in range(6)]
    rows = [(i + 1, f"{own[i]}\n{x}") for i, x in enumerate(lines)] + [(i, "\n".join([own[i], *lines])) for i in (4, 5)]
    got = by_id(linededup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")), "text")
    assert got == dict(rows) | {5: own[5]}


@pytest.mark.parametrize("first, later", [(2, 1), (1, 2), (2, 2)])
def test_passages_are_found_that_stand_twice(spark, first, later):
    passage = "\n".join(" ".join(words(12)) for _ in range(4))
    own = [" ".join(words(40)) for _ in range(6)]
    text = lambda o, n: "\n".join([o[0], *[f"{passage}\n{x}" for x in o[1:n + 1]]])
    rows = [(1, text(own[:3], first)), (2, text(own[3:], later))]
    got = by_id(linededup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")), "text")
    assert got == {1: rows[0][1], 2: "\n".join(own[3:4 + later])}


def test_common_blocks_leave_no_shared_passage():
    for _ in range(300):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 25))] for _ in range(2))
        size = [0, 1, 2, 3, 4, 5]
        cut = {j for lo, hi in linededup.common_blocks(a, b, [size[x] for x in b], 8) for j in range(lo, hi)}
        shared = {j for lo, hi in itertools.combinations(range(len(b) + 1), 2) if sum(size[x] for x in b[lo:hi]) >= 8
                  and any(a[i:i + hi - lo] == b[lo:hi] for i in range(len(a))) for j in range(lo, hi)}
        assert cut <= shared and {j for j in shared - cut if b[j]} == set()


def test_patience_diff_aligns_in_order():
    for _ in range(300):
        a, b = ([rng.randrange(8) for _ in range(rng.randrange(12))] for _ in range(2))
        pairs = linededup.patience(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    assert linededup.patience(list("xabcabd"), list("abcabdy")) == [(i + 1, i) for i in range(6)]


def test_benchmark_passages_are_found_with_edits(spark):
    items = [" ".join(words(45)) for _ in range(6)] + [None, "", "tiny"]
    def damaged(text, k):
        t = list(text)
        for at in rng.sample(range(len(t)), k):
            t[at] = "#"
        return "".join(t)
    rows = [(i, prose(50) + damaged(items[i % 6].upper() if i % 2 else items[i % 6], i % 4) + prose(30)) for i in range(24)]
    rows += [(100 + i, prose(300)) for i in range(5)] + [(200, None), (201, ""), (202, "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    folded = bench.withColumn("text", F.lower("text"))
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs.where("text IS NULL OR text NOT LIKE '%É%'"), folded).collect()}
    assert got == {(i, i % 6) for i, t in rows[:24] if "É" not in t}


def test_any_eighty_characters_of_an_item_are_found(spark):
    item = "".join(rng.choices("abcdefghij klmnop", k=400))
    rows = [(at, "XY" * 30 + item[at:at + 80] + "ZW" * 30) for at in range(321)]
    rows += [(1000 + at, "XY" * 30 + item[at:at + 60] + "ZW" * 30) for at in range(0, 341, 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(7, item)], "item_id int, text string"))
    assert sorted(r.doc_id for r in found.collect()) == list(range(321))


def test_long_text_full_of_benchmark_passages():
    item = "".join(rng.choices("abcdefghijklmnop ", k=500))
    segments = decontamination.Segments([item])
    text = (item + "#" * 100) * 2500       # more shared q-grams than are counted at once
    block, = textarrays.blocks(pa.array(["nothing here", text]))
    doc, seg, at, edits = decontamination.find(block, segments)
    exact = {(int(s), int(a) // 600) for s, a, e in zip(seg, at, edits) if e == 0}
    assert set(doc) == {1} and exact >= {(s, i) for s in range(len(segments.codes)) for i in range(1, 2499)}


def test_edit_distance_equals_the_full_table():
    def full(text, s):
        row = [0] * (len(text) + 1)
        for i, c in enumerate(s, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)
    for _ in range(200):
        segment = rng.choices("abc", k=30)
        text = segment[:]
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = "z"
        codes = [np.array([ord(c) for c in x], np.uint32) for x in (text, segment)]
        got = decontamination.edit_distances(codes[0], np.array([-6]), [codes[1]], np.array([3]))[0]
        assert got == full(text, segment)


def test_languages_are_learned_and_rejected(spark):
    alphabets = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}   # made-up languages
    make = lambda lang: " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(20))
    rows = [(i, make(lang), lang) for i, lang in enumerate(rng.choices(list(alphabets), k=300))]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, "12 34 !", None), (903, "ß", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(language.predict(docs, language.train(docs.where(~language.held_out()))), "lang_pred", "score", "rejected")
    assert np.mean([got[i][0] == lang for i, _, lang in rows[:300]]) > 0.98
    assert all(got[i] == (language.UNKNOWN, 0.0, True) for i in (900, 901, 902))
    assert got[903][0] in alphabets and all(0 <= s <= 1 for _, s, _ in got.values())
    untaught = language.predict(docs, language.train(docs.where("false")))
    assert {r.lang_pred for r in untaught.collect()} == {language.UNKNOWN}


def test_token_files_are_split_across_blocks(spark, tmp_path):
    files, expected = {"a": [], "b": [], "c": [7, 9, 9]}, set()
    for name in ("a", "b"):
        for _ in range(60):
            files[name] += [*(rng.randrange(60_000) or 1 for _ in range(rng.choice([0, 1, 5, 40]))), 0]
    files["b"] += [5, 6]
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, "<u2").tobytes())
        first = n = 0
        for end in [i for i, t in enumerate(tokens) if t == 0]:
            expected.add((name, n, first, end - first, True))
            first, n = end + 1, n + 1
        if first < len(tokens):
            expected.add((name, n, first, len(tokens) - first, False))
    (tmp_path / "empty").write_bytes(b"")
    for block in (2, 16, 1 << 20):
        got = tokenfiles.token_counts(spark, str(tmp_path), 0, block=block).collect()
        assert {(os.path.basename(r[0]), *r[1:]) for r in got} == expected and len(got) == len(expected)


def test_revisits_take_the_latest_earlier_response(spark):
    # Made-up crawl records: id, URL, hour, kind, status, headers.
    rows = [(1, "http://www.A.org/x/?b=2&a=1#top", 1, "response", 200, {"etag": "1", "content-length": "9", "age": "0"}),
            (2, "https://a.org/x?a=1&b=2&utm_source=q", 30, "response", 200, {"etag": "2", "content-length": "8"}),
            (3, "a.org/x?a=1&b=2", 29, "revisit", 304, {"etag": "W/1", "content-length": "0", "age": "5"}),
            (4, "a.org/x?a=1&b=2", 31, "revisit", 304, {"etag": "1"}), (5, "a.org/y", 31, "revisit", 304, None),
            (6, None, 31, "revisit", 304, {}), (7, "a.org/x?a=1&b=2", None, "revisit", 304, {}),
            (8, "a.org/x?a=1&b=2", 30, "revisit", 304, {"etag": "2"}), (9, "a.org/x?a=1&b=2", 40, "response", 500, {"etag": "1"}),
            (10, "a.org/x?a=1&b=2", 41, "revisit", 304, {"last-modified": "x"})]
    records = (spark.createDataFrame(rows + rows[2:3], "record_id long, url string, h long, kind string, status int, headers map<string,string>")
               .withColumn("at", F.timestamp_seconds(F.col("h") * 3600)))
    got = {r.record_id: (r.outcome, r.refers_to, r.headers) for r in warc.resolve(records).collect()}
    assert got == {3: ("resolved", 1, {"etag": "W/1", "content-length": "9", "age": "5"}), 4: ("changed", 2, None),
                   5: ("no_response", None, None), 6: ("no_response", None, None), 7: ("no_response", None, None),
                   8: ("resolved", 2, {"etag": "2", "content-length": "8"}), 10: ("changed", 2, None)}


def test_tool_calls_are_ordered_checked_and_canonical(spark):
    # Made-up calls: a chain of 20, a cycle, a missing identifier and faulty arguments.
    calls = [(1, i, f"c{i}", "f", '{"n": %d, "a": {"z": 1, "b": 2}}' % i, f"c{i - 1}") for i in range(20)]
    calls += [(2, 1, "x", "f", '{"n": "1"}', "y"), (2, 2, "y", "f", "[1]", "x"), (2, 3, None, "g", None, None), (2, 4, "x", "f", "{}", None)]
    frame = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, 5, "c3", "ok"), (1, 6, "c3", "late")], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("f", "n", "number", True), ("f", "a", "object", False)],
                                    "name string, parameter string, type string, required boolean")
    rows = toolcalls.link(frame, results, schemas).collect()
    got = {(r.conv_id, r.call_id): r for r in rows}
    assert len(rows) == 23 and [got[1, f"c{i}"].step for i in range(20)] == list(range(20))
    assert got[1, "c3"].exchange == '{"arguments":{"a":{"b":2,"z":1},"n":3},"id":"c3","name":"f","result":"ok"}'
    assert got[2, "x"].step is None and got[2, "x"].errors == ["n: missing or not number"] and not got[2, "y"].valid
    assert got[2, None].exchange == '{"arguments":null,"id":null,"name":"g","result":null}'


def test_tool_call_arguments_must_be_one_object_and_calls_follow_what_they_build_on(spark):
    # Made-up calls: the last has no identifier but builds on a call at step 1.
    arguments = ['{"n":1} x', '{"n":1},{"n":2}', '{"n":1}],[{"n":1}', '{"n":1,"n":2}', '{"n":1.0}', '{"n":1.5}', ' {"n":1} ', '{"n":true}', "x" * 100_000]
    calls = [(1, i, f"c{i}", "f", a, f"c{i - 1}" if i == 1 else None) for i, a in enumerate(arguments)]
    calls += [(1, 90, None, "f", '{"n":1}', "c1"), (1, 91, None, "f", '{"n":1}', "gone"), (None, 92, None, "f", '{"n":1}', None)]
    frame = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("f", "n", "integer", True)], "name string, parameter string, type string, required boolean")
    got = {r.turn: r for r in toolcalls.link(frame, results, schemas).collect()}
    none, twice, wrong = ["arguments: not an object"], ["arguments: repeated key"], ["n: missing or not integer"]
    assert [got[i].errors for i in range(9)] == [none, none, none, twice, [], wrong, [], wrong, none]
    assert [got[i].step for i in (0, 1, 90, 91, 92)] == [0, 1, 2, 0, 0] and len(got) == 12
    assert toolcalls.link(frame.where("false"), results, schemas).isEmpty()


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    bench = spark.createDataFrame([(1, "some text that is long enough")], "item_id int, text string")
    for df in (jaccard.similar_groups(none), quality.measure(none), linededup.dedupe_lines(none),
               sharding.shard_by_size(none, 3, "id"), decontamination.contaminated(none, bench),
               decontamination.contaminated(docs, bench.where("false"))):
        assert df.isEmpty()
