"""The corpus operators against plain brute-force versions, on small rows that
hold nulls, empty and long texts, repeated rows and columns of clashing names.
All texts, credentials and personal data here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from millwright.llm import (
    decontamination, main_text, near_duplicates, neighbours, packing, personal_data, repeats, secret_scan, sharding, toxicity,
)
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, shard string, secrets int"


def _prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdeilnorst") for _ in range(pick.randint(2, 7))) for _ in range(words))


BASE = _prose(1, 300)
TEXTS = [
    BASE, BASE, BASE.replace(BASE.split()[150], "changed", 1), _prose(2, 300), _prose(3, 40) + " " + BASE[:700] + _prose(4, 40),
    None, "", None, "word", "two words", "é" * 500, "nd, " * 400, _prose(5, 12_000), "\x01 . , ..", "word", "\u0130, \u0130. A\u0301.",
]
ROWS = [(i, t, f"s{i % 3}" if i % 5 else None, "x", 7) for i, t in enumerate(TEXTS)] + [(None, "no key", "", "x", 7), (3, TEXTS[3], "s0", "x", 7)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_gapless_and_only_grow_into_the_new_one(spark, docs, empty):
    many = spark.range(5000).withColumnRenamed("id", "doc_id").unionByName(docs.select("doc_id"))
    rows = sharding.assign_shards(many, "doc_id", 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 7)
    assert len(rows) == 5000 + len(ROWS) and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0.08 < sum(r["grown_shard"] == 7 for r in rows) / len(rows) < 0.17
    assert sharding.assign_shards(empty, "doc_id", 7).count() == 0
    assert sharding.assign_shards(docs, "doc_id", 7).schema["shard"].dataType.simpleString() == "int"


def test_secrets_and_redaction(spark):
    token = "q7Zt2LmX9vKc4RbW8nYp3HsD"
    rows = [(1, 'api_key = "abc123"; é password: token : abcdefgh'), (2, "AKIA" + "B7" * 9 + " " + "0a" * 13), (3, f"see {token}."),
            (4, None), (5, "123e4567-e89b-12d3-a456-426614174000 some/long/path/of/words/here1"), (6, "secret=ab")]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "id long, text string"))
    out = {r["id"]: r for r in found.select("*", secret_scan.listed(F.col("secrets")).alias("list"),
                                            secret_scan.redact(F.col("text"), F.col("secrets"), "#").alias("clean")).collect()}
    assert out[1]["list"] == "assign:0:17" and out[1]["clean"].startswith('#"; é')
    assert out[2]["list"].startswith("access:0:22") and "hex:23:49" in out[2]["list"]
    assert out[3]["clean"] == "see #." and out[4]["clean"] is None
    assert out[5]["list"] == "" and out[6]["list"] == ""


def test_peak_entropy_equals_a_plain_count(spark):
    def plain(text: str, size: int = secret_scan.WINDOW) -> float:
        parts = [Counter(text[i : i + size]) for i in range(len(text) - size + 1)]
        return max(-sum(n / size * np.log2(n / size) for n in p.values()) for p in parts)

    texts = ["a" * 25, "abababababababababababab", "q7Zt2LmX9vKc4RbW8nYp3HsDaaaaaaaaaaaaaaaaaaaaa", "0123456789abcdefghij", _prose(9, 60).replace(" ", "-")]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", secret_scan.peak_entropy(F.col("t")).alias("h")).collect()
    assert all(abs(r["h"] - plain(r["t"])) < 1e-9 for r in rows)


def test_very_long_candidates(spark):
    pick = random.Random(8)
    blob = "".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=300_000))
    rows = spark.createDataFrame([("a-" * 50_000 + "1",), (blob,)], "text string")
    assert [r["n"] for r in secret_scan.find_secrets(rows).select(F.size("secrets").alias("n")).collect()] == [0, 1]


def test_benchmark_phrases_equal_brute_force(spark, docs, empty):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [("a", " ".join(BASE.split()[20:50])), ("b", "two words"), ("c", None), ("d", " ".join(BASE.split()[30:44])), ("e", "...")]
    phrases = defaultdict(set)
    for name, text in items:
        words = word.findall(text or "")
        for i in range(max(1, len(words) - 12) if words else 0):
            phrases[tuple(words[i : i + 13])].add(name)
    want = Counter()
    for key, text, *_ in ROWS:
        words, hit, names = word.findall((text or "").lower()), set(), set()
        for phrase, of in phrases.items():
            for i in range(len(words)):
                if tuple(words[i : i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    names |= of
        want[(key, len(words), len(hit), tuple(sorted(names)))] += 1
    found = decontamination.find_phrases(decontamination.build_index(docs), items)
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in found.collect()) == want
    assert decontamination.find_phrases(decontamination.build_index(empty), items).count() == 0


def test_near_duplicates(docs, empty):
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    of = defaultdict(set)
    for r in rows:
        of[r["class_id"]].add(r["doc_id"])
    assert of[0] == {0, 1, 2} and of[5] == {5, 6, 7} and of[8] == {8, 14} and of[4] == {4}
    assert sum(r["stays"] for r in rows) == len(of)
    kept = near_duplicates.keep_one(docs, near_duplicates.near_duplicate_classes(docs))
    assert kept.count() == len(of) and kept.columns == docs.columns
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_near_duplicates_within_a_template(spark):
    # Made-up texts: all share a template, and only those with ids 2n and 2n + 1 are near copies.
    rows = []
    for i in range(150):
        own = _prose(1000 + i, 20).split()
        rows += [(2 * i, " ".join([_prose(7, 120), *own])), (2 * i + 1, " ".join([_prose(7, 120), *own[:7], _prose(3000 + i, 13)]))]
    pick = random.Random(6)
    pick.shuffle(rows)
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i // 2 * 2 for i in range(300)}


@pytest.mark.parametrize("length", [40, 400])
def test_repeats_equal_brute_force(docs, empty, length):
    texts = [(key, (text or "").encode()) for key, text, *_ in ROWS]
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    want = Counter()
    for key, text in texts:
        cover = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                cover[i : i + length] = True
        want[(key, len(text), bytes(np.frombuffer(text, np.uint8)[~cover]))] += 1
    found = repeats.remove_repeats(docs, length=length).collect()
    assert Counter((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in found) == want
    assert repeats.remove_repeats(empty).count() == 0


def test_neighbours_reach_the_recall_and_break_ties_by_id(spark):
    make = np.random.default_rng(5)
    vectors = make.normal(size=(3000, 16))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    hits = 0
    for query in range(0, 3000, 20):
        order = np.lexsort((np.arange(3000), -np.round(vectors @ vectors[query], 9)))
        hits += len(set(order[order != query][:20].tolist()) & set(got[query]))
    assert len(got) == 150 and hits / 3000 >= 0.9
    assert got[100] == [*range(101, 121)]
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0), 20).count() == 0


def test_packing_is_an_exact_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = Counter(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (1,) for _, t, *_ in ROWS)
    pieces = packing.pack(docs.withColumn("doc_id", F.monotonically_increasing_id()), path, length=256).toPandas()
    back = pieces.sort_values(["doc_id", "start"]).groupby("doc_id")["ids"].apply(lambda x: tuple(np.frombuffer(b"".join(x), "<u4").tolist()))
    assert Counter(back) == want
    for number, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() == 256 or number == pieces["sequence_id"].max()
    assert packing.pack(docs, path, shares={"s1": 1.0}).count() > 0
    assert packing.pack(empty, path).count() == 0


def test_mixture_holds_in_every_sequence():
    mixture = packing.Mixture([600_000, 300_000, 100_000])
    _, _, count, out = mixture.pieces(np.array([0]), np.array([0]), np.array([600_000]))
    share = np.bincount(out // 2048, count)[:-1] / 2048
    assert abs(share - 0.6).max() < 0.07


def test_personal_data_equals_the_patterns():
    text = ("a@b@c.de x.y+z@mail.example.org@k.io 1.2.3.4.5.6.7.8 999.1.1.1 card 4111 1111 1111 1111 +44 (20) 7946-0958 +1 "
            "IBAN GB82 WEST 1234 5698 7654 32 account no: 12345678 https://me:pw@host.example " + "9" * 5000)
    found = defaultdict(list)
    for kind, start, end in personal_data.personal_spans(text):
        found[personal_data.KINDS[kind]].append(text[start:end])
    assert found["email"][:2] == ["b@c.de", "x.y+z@mail.example.org"]
    assert found["ip"] == ["1.2.3.4", "5.6.7.8"] and found["phone"] == ["+44 (20) 7946-0958"]
    assert found["card"] == ["4111 1111 1111 1111"] and found["iban"] == ["GB82 WEST 1234 5698 7654 32"]
    assert found["account"] == ["12345678"] and found["login"] == ["me:pw"]


def test_main_text(spark):
    page = "<body><nav><a>Menu</a></nav><div class=note-x>Same</div><div id=text><p>One &amp; <b>t</b>wo {}<p>three\n {}</div><div class='comments'>No</div><footer>f"
    rows = [("http://a.example/1", page.format(i, i)) for i in range(4)] + [
        ("http://b.example", "<article><h1>T</h1><p>x<script>'</p>'</script></article><aside>n</aside>"), (None, None), ("http://b.example", "<a href='")]
    df = spark.createDataFrame(rows, "url string, html string").withColumn("main_text", F.lit(1))
    found = Counter(r["main_text"] for r in main_text.extract_main_text(df).collect())
    assert found == Counter([f"One & two {i} three {i}" for i in range(4)] + ["T x", "", ""])


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'>{}</body>", "<body><div id='page' class='no-comments'>{}</div></body>", "<a>Skip</a><form>{}</form>"])
def test_names_around_a_whole_page_are_no_furniture(page):
    inner = "<nav>Menu</nav><article><p>" + "The article. " * 20 + "</p></article><div class=comments><p>No</p></div>"
    found = main_text.main_text(page.format(inner), {"places": [], "drop": []})
    assert found == " ".join(["The article."] * 20)
    assert main_text.main_text("<nav>Menu</nav><footer>Imprint</footer>", {"places": [], "drop": []}) == ""


def test_wrappers_stay_small_on_long_and_ever_changing_pages():
    pick = random.Random(4)
    name = lambda: "".join(pick.choices("ghijklmnop", k=9))
    row = "".join(f"<td class={c}>{{0}}</td>" for c in ("name", "price", "size", "date", "code"))
    table = "<table>" + "".join(f"<tr>{row.format(i)}" for i in range(20_000)) + "</table>"
    assert len(main_text.aligned(main_text.page_wrapper(table), main_text.page_wrapper(table + "<p>end"))) <= main_text.MAX_SLOTS
    whole = []
    for i in range(60):
        parts = "".join(f"<p id={name()}>Line {i} {name()}</p><br>" for _ in range(100))
        whole = main_text.aligned(whole, main_text.page_wrapper(f"<div id=top>Same here</div><div id=text>{parts}</div>"))
    assert len(whole) <= main_text.MAX_SLOTS
    rule = main_text.rules(whole)
    assert main_text.main_text("<div id=top>Same here</div><div id=text><p id=new>New line</p></div>", rule) == "New line"


def test_toxicity_on_held_out_rows(spark):
    pick = random.Random(3)
    texts = [(i, _prose(i + 50, 60) + (" " + " ".join(pick.choices(["zorg", "blarg", "fnord"], k=3)) if i % 4 == 0 else "")) for i in range(400)]
    df = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string").withColumn("toxic", F.lit("old"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    graded = {r["doc_id"]: r["toxic"] for r in toxicity.grade(df, toxicity.fit(df, labels)).collect()}
    assert sum(graded[i] == (i % 4 == 0) for i in range(200, 400)) >= 196
    assert not graded[900] and not graded[901]
    assert toxicity.grade(df, toxicity.fit(df, labels.limit(0))).filter("toxic").count() == 0
    plan = toxicity.grade(df, toxicity.fit(df, labels))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "score(text" in plan  # the other columns stay out of Python
