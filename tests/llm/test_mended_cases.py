"""Cases in which layouts, lengths, neighbouring documents or column names
decide whether the corpus operators give the right result."""

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.llm import decontamination, main_text, near_duplicates, neighbours, secret_scan, sharding


def _extracted(pages):
    wrapper = []
    for page in pages:
        wrapper = main_text.aligned(wrapper, main_text.page_wrapper(page))
    rule = main_text.rules(wrapper)
    return [main_text.main_text(page, rule) for page in pages]


def _body(i, parts=4):
    return [f"Page {i} tells in part {k} of {i * 7 + k} things." for k in range(parts)]


def _paragraphs(lines):
    return "".join(f"<p>{line}</p>" for line in lines)


def test_a_constant_byline_takes_no_paragraph_with_it():
    pages = [f"<div class=post><p>By staff</p><h2>Title {i}</h2>{_paragraphs(_body(i))}</div>" for i in range(5)]
    assert _extracted(pages) == [" ".join([f"Title {i}", *_body(i)]) for i in range(5)]


def test_copies_of_a_page_do_not_make_its_text_furniture():
    copies = ["<div class=one><p>One block only.</p></div>"] * 3
    others = [f"<div class=post>{_paragraphs(_body(i))}</div>" for i in range(4)]
    assert _extracted(copies + others) == ["One block only."] * 3 + [" ".join(_body(i)) for i in range(4)]


def test_a_second_layout_keeps_its_article():
    pages = [f"<div class=post>{_paragraphs(_body(i, 9))}</div>" for i in range(9)] + [f"<div class=story>{_paragraphs(_body(50))}</div>"]
    assert _extracted(pages)[-1] == " ".join(_body(50))


def test_cards_in_article_elements_are_not_the_article():
    pages = [f"<div class=text>{_paragraphs(_body(i))}</div><article><h3>Card {i}</h3></article><article><h3>Card {i + 1}</h3></article>"
             for i in range(5)]
    assert _extracted(pages) == [" ".join(_body(i)) for i in range(5)]


@pytest.mark.parametrize("length", [20, 32, 40, 90])
@pytest.mark.parametrize("alphabet", [string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, "0123456789ABCDEF"])
def test_few_random_strings_pass_for_words(spark, alphabet, length):
    draw = random.Random(length)
    made = ["".join(draw.choices(alphabet, k=length)) for _ in range(1000)]  # made up for this test
    mixed = [m for m in made if set(m) & set(string.digits) and set(m) & set(string.ascii_letters)]
    rows = spark.createDataFrame([(m,) for m in mixed], "t string")
    assert rows.filter(~secret_scan.looks_random(F.col("t"))).count() <= 0.03 * len(mixed)


def test_names_and_paths_are_no_secrets(spark):
    names = ["/usr/share/doc/python3/examples2", "covid19-vaccine-rollout-2021", "report_2024-05-12_final_v2", "CustomerOrderHistory2Table",
             "aaaaaaaaaaaaaaaaaaaaaaaaaaa1", "123e4567-e89b-12d3-a456-426614174000"]
    found = spark.createDataFrame([(n,) for n in names], "t string").filter(secret_scan.looks_random(F.col("t")))
    assert found.collect() == []


def test_words_near_each_other_in_two_documents_do_not_match(spark):
    docs = spark.createDataFrame([(1, "x alpha beta"), (2, "gamma delta y"), (3, "delta q gamma beta alpha")], "doc_id long, text string").coalesce(1)
    found = decontamination.find_phrases(decontamination.build_index(docs), [("item", "alpha beta gamma delta")])
    assert {r["doc_id"]: r["near_items"] for r in found.collect()} == {1: [], 2: [], 3: ["item"]}


def test_columns_may_have_any_name(spark):
    names = ["_digest", "_key", "_text", "_repeat", "_row", "_start", "_part", "_rows", "row", "part", "start", "key", "digest", "stays", "kept"]
    rows = [(i, f"text number {i // 2}", *range(len(names))) for i in range(6)]
    df = spark.createDataFrame(rows, ["doc_id", "text", *names])
    kept = near_duplicates.keep_one(df, near_duplicates.near_duplicate_classes(df))
    assert kept.columns == df.columns
    assert sorted(map(tuple, kept.collect())) == rows[::2]
    sharded = sharding.assign_shards(df, "doc_id", 3)
    assert sharded.columns == [*df.columns, "shard", "grown_shard", "slot"]
    assert sorted(tuple(r)[: len(df.columns)] for r in sharded.collect()) == rows


@pytest.mark.parametrize("size", [60, 200])
def test_neighbours_are_found_in_clusters(size):
    draw = np.random.default_rng(size)
    vectors = np.repeat(draw.normal(size=(6000 // size, 32)), size, axis=0)
    vectors = draw.permutation(vectors + 0.15 * draw.normal(size=vectors.shape))
    asked = vectors[::20]
    nearest = np.argsort(-(asked @ vectors.T), axis=1)[:, :20]
    found = neighbours.Graph(vectors).search(asked)
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(nearest, found, strict=True)]) >= 0.9
