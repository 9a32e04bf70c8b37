import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from bankflow.llm import alignment, jobs

FOLDER = os.environ["TOKENIZER_DIR"]
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def files():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def brute_force(texts, files):
    """Whole texts encoded at once, their links as plain lists."""
    a, b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
    found, holders = {}, Counter()
    for i, text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelt = ([bytes(byte[c] for c in a.id_to_token(t)) for t in ids[0]],
                 [bytes([int(p[3:5], 16)]) if b.is_byte(t) else p.replace("▁", " ").encode() for t in ids[1] for p in [b.id_to_piece(t)]])
        groups = []
        if text and b"".join(spelt[0]) == b"".join(spelt[1]) == (" " + text).encode():
            ends = [[sum(map(len, x[: k + 1])) for k in range(len(x))] for x in spelt]
            start = 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                groups.append([[t for t, e in zip(ids[s], ends[s]) if start < e <= end] for s in (0, 1)])
                start = end
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        holders.update(links.keys())
        found[i] = groups, links
    most = Counter()
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    rows = []
    for i, (groups, links) in found.items():
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), links.total(),
                     sum(n for p, n in links.items() if holders[p] == most[p[0]]), sum(n * holders[p] for p, n in links.items()),
                     hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return sorted(rows), holders


ODD = [None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a \n b", "a  b", "tab\t tab", "x\x1c y", "▁", "x▁y and more", "it's 2,000 o'clock",
       "naïve café", "日本語の テキスト です", "👍🏽 ok \U0001F9D1‍\U0001F680", "<|endoftext|> <s> </s> <unk> <0x41>", "é ́x", "\0 nul", "internationalisation", "a" * 3000, "word " * 2000]


def test_equals_whole_texts_encoded_at_once(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "FAN", 2)
    monkeypatch.setattr(alignment, "MEMORY", 50)
    texts = [(i, t) for i, t in enumerate(ODD * 2)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, n_a string").repartition(7)
    found = alignment.Alignment(spark, docs, *files, whole_groups=True)
    rows, holders = brute_force(texts, files)
    out = found.documents().collect()
    assert sorted(tuple(r[c] for c in COLUMNS) for r in out) == rows
    assert all(hashlib.sha256(r["groups"].encode()).hexdigest() == r["groups_sha256"] for r in out if r["groups"])
    assert {(r["a_id"], r["b_id"]): r["n_docs"] for r in found.pair_counts().collect()} == holders


def test_no_documents(spark, files):
    found = alignment.Alignment(spark, spark.createDataFrame([], "doc_id long, text string"), *files)
    assert found.documents().count() == found.pair_counts().count() == 0


def test_job_over_all_documents(spark, small, files):
    texts = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    out = jobs.aligned_tokens(spark, small).select(COLUMNS).collect()
    assert sorted(map(tuple, out)) == brute_force(texts, files)[0]
