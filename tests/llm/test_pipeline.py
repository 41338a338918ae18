"""The corpus pipeline from a folder of tables to tokens, over documents made up for the test."""

import os
import random
import uuid

from tokenizers import Tokenizer

import corpus_pipeline
from skylane.session import checkpoint_dir

rng = random.Random(3)
ALPHABETS = {"aa": "abcdefg", "bb": "hijklmn", "cc": "opqrstu"}


def lines(lang, n):
    word = lambda: "".join(rng.choices(ALPHABETS[lang], k=rng.randint(3, 8)))
    return [" ".join(word() for _ in range(12)) for _ in range(n)]


def changed(text, n):
    """A near-copy with every word of n lines replaced."""
    out = list(text)
    for at in rng.sample(range(len(out)), n):
        out[at] = lines("aa", 1)[0]
    return out


def test_a_near_copy_leaves_nothing_behind(spark):
    first, other = lines("aa", 60), lines("aa", 60)
    rows = [(1, "\n".join(first), "x"), (2, "\n".join(changed(first, 2)), "x"), (3, "\n".join(other[:30] + first[:10]), "x"), (4, "", "x"), (5, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_before string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_passages(spark, docs, "").collect()}
    assert kept == {1: rows[0][1], 3: "\n".join(other[:30]), 4: "", 5: None}


def test_pipeline_from_documents_to_tokens(spark):
    texts = [(lang, lines(lang, 12)) for lang in rng.choices(list(ALPHABETS), k=240)]
    secret = " ".join(lines("aa", 4))
    rows = [(i, "\n".join(t), lang, "s", 1) for i, (lang, t) in enumerate(texts)]
    odd = {500: texts[0][1], 501: changed(texts[1][1], 1), 502: [*lines("aa", 5), secret, *lines("aa", 5)], 503: ["12 34 ! 56"] * 3}
    rows += [(i, "\n".join(t), "aa", "s", 1) for i, t in odd.items()] + [(504, None, None, None, None)]
    folder = f"{checkpoint_dir(spark)}/test-corpus-{uuid.uuid4().hex}"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, secret)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not set(got) & {500, 502, 503, 504} and len(got) >= 235
    assert 501 not in got
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i in list(got)[:40]:
        ids = tokenizer.encode(rows[i][1], add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].n_tokens == len(ids)
