"""BPE, packing, archives, personal data and toxicity against plain versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlake.llm import bpe, packing, pii, queries, textarrays, toxicity, warc

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n  x", "don't we'll 'really'", "é中文 　½", "a" * 5000, "ab " * 4000, "x <|endoftext|> y"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k, t, "clash") for k, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, best string")


def test_merge_replay_gives_the_ids_of_the_public_library():
    import tiktoken

    with open(vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    random.seed(3)
    parts = [*"abcdestrvml'' \n\t\r!?.-012", "é", "中", "½", "\xa0", " ", "\x1c", "\x85", "😀", "́", "'re", " 's", "tion"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 40))) for _ in range(3000)] + [t or "" for t in ODD]
    table = textarrays.WordTable(bpe.MergeReplay(ranks))
    for first, end, data, offsets in textarrays.text_chunks(pa.array(texts), limit=5000):
        ids, at = table.tokens(data, offsets)
        for row in range(first, end):
            assert ids[at[row - first] : at[row - first + 1]].tolist() == library.encode_ordinary(texts[row])


def test_encoding_round_trip(odd_docs):
    rows = bpe.round_trip_digests(odd_docs, vocabulary("byte_bpe_multi_50k.tiktoken")).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {k: hashlib.sha256((t or "").encode()).hexdigest() for k, t in enumerate(ODD)}
    assert bpe.round_trip_digests(odd_docs.where("false"), vocabulary("byte_bpe_multi_50k.tiktoken")).count() == 0


def test_packing_keeps_every_token_once_and_pads_nothing(odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    pieces = packing.pack(odd_docs, vocabulary("byte_bpe_50k.json")).toPandas()
    for key, own in pieces.sort_values("start").groupby("doc_id"):
        assert [i for ids in own["ids"] for i in ids] == tokenizer.encode(ODD[key] or "", add_special_tokens=False).ids + [1]
    lengths = pieces.groupby("sequence_id")["length"].sum()
    assert all(n & (n - 1) == 0 for n in lengths)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]]


def test_long_words_with_a_regular_pattern_differ():
    word = "ab"
    while len(word) < 2048:
        word += word.translate(str.maketrans("ab", "ba"))
    data = f"{word} {word.translate(str.maketrans('ab', 'ba'))}".encode()
    points = np.frombuffer(data, np.uint8)
    half = len(word)
    assert len(set(textarrays.word_hashes(points, np.array([0, half + 1]), np.array([half, len(data)])).tolist())) == 2
    table = textarrays.WordTable(lambda words: (np.array([len(w) for w in words]), np.array([ord(c) for w in words for c in w], np.int32)))
    assert bytes(table.tokens(points, np.array([0, len(data)]))[0].astype(np.uint8)) == data


def test_packing_holds_few_tokens_of_long_examples():
    packer = packing.VectorPacker(packing.Limits(tokens=100, waiting_tokens=500))
    pieces = []
    for k in range(40):
        pieces += packer.add(k, 450)
        assert packer.need[: len(packer.examples), 0].sum() <= 500
    assert sum(p.length for p in [*pieces, *packer.finish()]) == 40 * 450


def test_packing_respects_all_limits():
    random.seed(1)
    limits = packing.Limits(tokens=100, segments=3, loss_tokens=60, waiting=16)
    packer, pieces, examples = packing.VectorPacker(limits), [], {}
    for k in range(300):
        examples[k] = (n := random.randint(1, 250), random.randint(0, n))
        pieces += packer.add(k, *examples[k])
    pieces += packer.finish()
    for sequence in {p.sequence for p in pieces}:
        own = [p for p in pieces if p.sequence == sequence]
        assert sum(p.length for p in own) <= 100 and len(own) <= 3
        assert sum(max(0, p.start + p.length - max(p.start, examples[p.example][1])) for p in own) <= 60
    for k, (n, _) in examples.items():
        assert sum(p.length for p in pieces if p.example == k) == n


def test_archives_read_back(spark, scratch_dir):
    pages = [(1, "http://a/\n", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", ""), (5, "é", "é" * 40000), (None, "x", "none")]
    frame = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int")
    index = warc.write_archives(frame, scratch_dir)
    rows = {r.page_id: r for r in warc.read_records(index, scratch_dir).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert rows[page_id].payload_bytes == len(payload)
        assert rows[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[page_id].payload in (None, payload)
    assert {k: r.refers_to for k, r in rows.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: None}
    assert warc.read_records(index.where("page_id = 5"), scratch_dir).count() == 1


def test_fixed_formats_equal_their_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+){3}", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    right = [
        lambda t, d: True, lambda t, d: all(int(p) < 256 for p in t.split(".")),
        lambda t, d: 13 <= len(d) <= 19 and pii.luhn(d), lambda t, d: 9 <= len(d) <= 15,
    ]
    random.seed(2)
    parts = ["a", "b@", "x.y", "@", "1", "12", "255", "256.", ".", " ", "-", "+", "+1", "(", "4111111111111111", "1.2.3.4", "é", "\n", "%"]
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.randint(0, 14)))
        plain = [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if right[k](m[0], re.sub("[^0-9]", "", m[0]))]
        assert pii.fixed_formats(text)[0] == plain


def test_contexts_find_identifiers_without_a_format(spark):
    # Made-up numbers: valid phone numbers after "call me" teach the pattern that then finds a local number.
    texts = [f"hello please call me +1 (212) 555-01{k:02d} soon" for k in range(30)] + ["please call me 555-0199-77 soon", "version 123456.7 is out", None, ""]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, kind string")
    found = {r.doc_id: (len(r.base), [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans]) for r in pii.personal_data(docs).collect()}
    assert found[30] == (0, [(3, "555-0199-77")])
    assert found[31] == found[32] == found[33] == (0, [])
    hidden = {r.doc_id: r.text for r in pii.redacted(docs).collect()}
    assert hidden[0] == "hello please call me <PHONE> soon" and hidden[30] == "please call me <PHONE> soon" and hidden[32] is None
    # Rows that share an id, or have none, keep their own spans.
    shared = pii.personal_data(docs.select(F.when(F.col("doc_id") < 30, 7).alias("doc_id"), "text")).collect()
    assert sorted(len(r.spans) for r in shared) == [0, 0, 0, *[1] * 31]


def test_personal_data_is_counted_by_its_own_kind(spark, scratch_dir):
    # Made up for the test: no address or number belongs to anyone.
    rows = [(1, "a@b.example c@d.example e@f.example"), (2, "from 10.0.0.1 to 10.0.0.2, ask +1 202 555 0100"), (3, "card 4111 1111 1111 1111"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = queries.personal_data(spark, scratch_dir).select("doc_id", "n_email", "n_ip", "n_card", "n_phone").collect()
    assert sorted(map(tuple, found)) == [(1, 3, 0, 0, 0), (2, 0, 2, 0, 1), (3, 0, 0, 1, 0), (4, 0, 0, 0, 0)]


def test_segments_are_the_maximal_ones():
    assert toxicity.segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_toxic_words_are_learnt_and_held_out_texts_found(spark):
    random.seed(5)
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    rows = []  # made-up texts; two made-up insults mark the toxic ones
    for k in range(600):
        text = random.choices(words, k=random.randint(5, 80))
        if k % 4 == 0:
            text[1:3] = random.choices(["zorgo", "blarf"], k=2)
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    rows += [(900, None, None), (901, "", None)]
    both = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.toxic_passages(both.select("doc_id", "text", F.lit(1).alias("score")), both.select("doc_id", "toxic")).toPandas()
    held = got[got["held_out"] & (got["doc_id"] < 600)]
    assert (held["predicted"] == (held["doc_id"] % 4 == 0)).mean() > 0.95
    assert got["score"].between(0, 1).all() and (got["predicted"][got["doc_id"] >= 900] == 0).all()
    none = toxicity.toxic_passages(both.select("doc_id", "text"), both.select("doc_id", "toxic").where("false"))
    assert none.where("predicted = 1").count() == 0
    # Two Python steps in a row would keep twice as many workers, with all that they hold.
    for scored in (toxicity.toxic_passages, toxicity.without_toxic):
        plan = scored(both.select("doc_id", "text"), both.select("doc_id", "toxic"))._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall("MapInArrow|EvalPython", plan)) == 1
