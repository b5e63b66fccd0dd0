"""Token records, vector codes and the prefix tree against plain versions.

All texts, vectors and chat turns here are made up for the tests.
"""

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlens.llm import prefix_tree, token_records, vector_codes
from gridlens.llm.checksums import crc32c

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums_match_the_bitwise_definition():
    assert plain_crc32c(b"123456789") == 0xE3069283
    counts = [1, 2, 127, 128, 129, 700]
    words = np.random.default_rng(1).integers(0, 1 << 16, sum(counts), dtype=np.uint16)
    ends = np.cumsum(counts)
    assert crc32c(words, counts).tolist() == [plain_crc32c(words[e - n:e].tobytes()) for e, n in zip(ends, counts, strict=True)]


TEXTS = ["Plain words, and words again.", None, "", "  ", "a  b\n\n c\t d 　e ", "x's 're 12ab!\x1c! y", "\n\nx y",
         "\U0001F600  \U0001F600 é́", "ends <|endoftext|> here", "word " * 20000, "same", "same"]


def test_token_records_hold_the_ids_in_order(spark, tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = [(i if i != 3 else None, t, "clash", 7) for i, t in enumerate(TEXTS)] + [(5, "second five", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string, start long").repartition(4)
    index = token_records.write_records(docs, ["doc_id", "text", "file"], str(tmp_path / "out"), TOKENIZER)
    found = token_records.read_records(index, str(tmp_path / "out")).orderBy("start").collect()
    assert [r.row.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    start = 0
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [*tokenizer.encode(r.row.text or "", add_special_tokens=False).ids, 0]
        assert (r.start, r.n_ids) == (start, len(ids))
        start += len(ids)
    # Any sample of the index can be read in any order.
    some = token_records.read_records(index.filter("row.doc_id > 6").orderBy(F.rand(1)), str(tmp_path / "out"))
    assert {(r.start, bytes(r.ids)) for r in some.collect()} == {(r.start, bytes(r.ids)) for r in found if (r.row.doc_id or 0) > 6}


def test_token_files_follow_the_record_format_and_damage_is_found(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string").coalesce(1)
    token_records.write_records(docs, ["doc_id"], str(tmp_path / "out"), TOKENIZER)
    data, lengths = b"".join(p.read_bytes() for p in sorted((tmp_path / "out" / "data").iterdir())), []
    while data:
        n = int.from_bytes(data[:8], "little")
        for part, crc in ((data[:8], data[8:12]), (data[12:12 + n], data[12 + n:16 + n])):
            c = plain_crc32c(part)
            assert int.from_bytes(crc, "little") == ((c >> 15 | c << 17) + 0xA282EAD8) % (1 << 32)
        lengths.append(n)
        frame, data = data[:16 + n], data[16 + n:]
    assert len(lengths) == 2
    with pytest.raises(ValueError):
        token_records.unframed([frame[:13] + bytes([frame[13] ^ 1]) + frame[14:]])


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = token_records.write_records(docs, ["doc_id"], str(tmp_path / "out"), TOKENIZER)
    assert token_records.read_records(index, str(tmp_path / "out")).count() == 0
    coded, _ = vector_codes.compress(spark.createDataFrame([], "vec_id long, embedding array<float>"), ["vec_id"])
    assert coded.count() == 0
    tree, lists = prefix_tree.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert tree.count() == 0 and prefix_tree.list_digests(lists).count() == 0


def test_products_are_exact_where_floats_are_not():
    rng = np.random.default_rng(2)
    x, y = rng.integers(-(1 << 29), 1 << 29, (50, 8)), rng.integers(-(1 << 29), 1 << 29, (16, 8))
    want = [[sum(int(a) * int(b) for a, b in zip(r, s, strict=True)) for s in y] for r in x]
    assert vector_codes.exact_products(x, y).tolist() == want
    assert (x.astype(float) @ y.T.astype(float)).astype(np.int64).tolist() != want


def plain_codes(vectors, parts, entries, rounds, scale):
    whole = [[math.floor(scale * x) for x in v] for v in vectors]
    width = len(whole[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for v in whole] for p in range(parts)]
    books = [[list(x) for x in c[:entries]] for c in cut]

    def pick(x, book):
        distances = [sum((a - b) ** 2 for a, b in zip(x, e, strict=True)) for e in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        for c, book in zip(cut, books, strict=True):
            groups = defaultdict(list)
            for x in c:
                groups[pick(x, book)[0]].append(x)
            for k, g in groups.items():
                book[k] = [sum(col) // len(g) for col in zip(*g, strict=True)]
    picks = [[pick(x, book) for x in c] for c, book in zip(cut, books, strict=True)]
    return [("".join(f"{p[i][0]:02x}" for p in picks), sum(p[i][1] for p in picks)) for i in range(len(vectors))], books


def test_vector_codes_match_a_plain_version(spark):
    rng = np.random.default_rng(3)
    kept = [rng.normal(0, 30, 12).astype(np.float32).tolist() for _ in range(60)]
    kept += [kept[0]] * 40 + [kept[1][:6] + kept[2][6:]]
    odd = [None, [math.nan] + [0.0] * 11, [None] + [0.0] * 11, [math.inf] + [0.0] * 11, [1.0, 2.0], []]
    rows = [(i, v, "clash") for i, v in enumerate(kept)] + [(200 + i, v, None) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string").repartition(5)
    coded, books = vector_codes.compress(vectors, ["vec_id", "code"], parts=4, entries=5, rounds=3)
    want, plain = plain_codes(kept, 4, 5, 3, 4096)
    assert {r.row.vec_id: (r.code, r.error) for r in coded.collect()} == dict(enumerate(want))
    assert books.entries.tolist() == plain
    assert np.abs(books.decode(want[0][0]) - kept[0]).max() < 100


def test_too_large_vectors_raise(spark):
    vectors = spark.createDataFrame([(1, [1e30] * 8)], "vec_id long, embedding array<float>")
    with pytest.raises(ValueError):
        vector_codes.compress(vectors, ["vec_id"])


def test_prefix_tree_matches_a_plain_version(spark):
    turns = [("user", "Hello"), ("assistant", "Hi there"), ("user", "More"), ("user", None), (None, "x"), ("assistant", "")]
    rng, rows = np.random.default_rng(4), []
    for c in range(60):
        n = 3 if c % 3 == 0 else int(rng.integers(1, 6))
        picked = [turns[0], turns[1], turns[2]] if c % 3 == 0 else [turns[i] for i in rng.integers(0, len(turns), n)]
        rows += [(c, i if i else None, *t, "clash") for i, t in enumerate(picked)]
    rows.append((None, 1, "user", "lost", None))
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(4)
    silent = spark.createDataFrame([(70,), (3,)], "conv_id long")
    tree, lists = prefix_tree.prefix_tree(data, silent)

    said = defaultdict(list)
    for c, _, role, text, _ in rows[:-1]:
        said[c].append((role or "", text or ""))
    said = {c: tuple(t) for c, t in said.items()} | {70: ()}
    members = defaultdict(list)
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            members[said[c][:d]].append(c)
    want = {}
    for node, inside in members.items():
        under = [n for n in members if n[:len(node)] == node]
        want[inside[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(inside), sum(len(n) == len(node) + 1 for n in under),
            sum(not any(m[:-1] == n for m in members if m) for n in under),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n))
    got = tree.collect()
    assert {(r[1], r[2]): tuple(r[3:]) for r in got} == want and len(got) == len(want)
    names = {r.node: (r.conversation, r.depth) for r in got}
    ends = {names[r.node]: r.conversations for r in lists.collect()}
    assert ends == {(i[0], len(n)): e for n, i in members.items() if (e := [c for c in i if said[c] == n])}
