"""Corpus operators against plain computations, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from lotledger.llm import fingerprints, labelled, language, packing, quality, tokens, toxicity
from lotledger.llm.components import connected_components
from lotledger.llm.mixing import mix_sources, repeat_copies
from lotledger.llm.near_duplicates import drop_near_duplicates, link_near_duplicates
from lotledger.llm.sharding import shard_documents, write_shards
from lotledger.llm.successors import with_next
from lotledger.llm.top_k import exact_top_k, whole_weights
from lotledger.llm.url_rules import judge_urls
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCS = "doc_id long, text string, source string, size long"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near copies of one, exact copies, nulls, empty and very short texts, a long one."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    base = rng.choices(words, k=120)
    rows = []
    for i in range(40):
        text = list(base)
        for _ in range(i % 8):
            text[rng.randrange(120)] = f"edit{rng.random()}"
        rows.append((i, " ".join(text), "a", 7))
    rows += [(40 + i, " ".join(rng.choices(words, k=rng.randrange(1, 200))) + ".", "b", None) for i in range(40)]
    rows += [(90, None, None, 1), (91, "", "c", 1), (92, "One two", "c", 1), (93, "one  TWO\n", "c", 1), (94, " \t", None, 1),
             (95, " ".join(rng.choices(words, k=30_000)), "b", 1), (96, "é ü ß", "b", 1), (97, "é ü ß", "b", 1)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def ngrams(text: str | None, n: int) -> frozenset:
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_near_duplicates_equal_all_pairs(docs, n, percent):
    sets = {r.doc_id: ngrams(r.text, n) for r in docs.collect()}
    component = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_ngrams, r.component) for r in link_near_duplicates(docs, n, percent).collect()}
    assert got == {i: (len(s), component[i]) for i, s in sets.items()}
    kept = {r.doc_id for r in drop_near_duplicates(docs, n, percent).collect()}
    assert kept == set(component.values())


def test_repeated_rows_stay_once(docs):
    """Rows made up for the test: repeated ones, one id with two texts, null ids, and a column named like a result."""
    odd = docs.filter("doc_id >= 80").withColumn("component", F.lit("own"))
    extra = odd.filter("doc_id = 95")
    rows = odd.unionByName(extra).unionByName(extra).unionByName(extra.withColumn("text", F.lit("quite another text")))
    rows = rows.unionByName(extra.withColumn("doc_id", F.lit(None).cast("long")))
    kept = drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    got = sorted((r.doc_id or -1, len(r.text or "")) for r in kept.collect())
    long = len(extra.first().text)
    assert got == sorted([(-1, long), (90, 0), (91, 0), (92, 7), (94, 2), (95, long), (95, 18), (96, 5)])


def test_only_copied_texts_of_an_id_go(spark):
    """Rows made up for the test: one id has a copy of a smaller id's text, a near copy and two texts of its own."""
    words = [f"w{i}" for i in range(100)]
    text, near, own, other = " ".join(words), " ".join([*words, "end"]), " ".join(words[::-1]), " ".join(words[::3])
    rows = [(1, text), (5, text), (5, near), (5, own), (5, own), (5, other), (5, None), (6, near), (7, own), (8, "alone")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {(1, text), (5, own), (5, other), (5, None), (8, "alone")} and kept.count() == 5


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 49), (7, 7), (None, 3)], "a long, b long")
    got = {(r.node, r.component) for r in connected_components(links).collect()}
    assert got == {(i, 0) for i in range(31)} | {(49, 49), (50, 49)}


def test_vector_search_equals_all_products(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(60)]
    vectors += [(100, vectors[3][1]), (101, vectors[3][1]), (102, None), (103, [1.0, None]), (104, [float("nan")] * 6), (105, []), (106, [2.0])]
    rows = spark.createDataFrame(vectors, "id long, v array<double>").select("id", whole_weights(F.col("v"), 100).alias("weights"))
    whole = {i: np.pad(np.floor(np.array(v) * 100).astype(int), (0, 6 - len(v))) for i, v in vectors if i not in (102, 103, 104)}
    want = set()
    for q in (i for i in whole if i % 4 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in exact_top_k(rows.filter("id % 4 = 0"), rows, 5).collect()} == want
    assert exact_top_k(rows.limit(0), rows, 5).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow")], "host string, path string, verdict string")
    urls = {"https://a.org/x?q": ("a.org/x", "block"), "http://B.A.ORG/x/yz#f": ("a.org/x/y", "allow"), "http://ba.org/x": ("org/", "allow"),
            "http://a.org": (None, "allow"), "a.org/x": (None, "allow"), None: (None, "allow"), "http://a.com/x": (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, verdict string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(urls)
    assert {r.url: (r.rule, r.verdict) for r in got} == urls
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_shards_keep_their_limit(docs):
    rows = docs.unionByName(docs.filter("doc_id < 40"))
    got = shard_documents(rows, 3_000).groupBy("shard").agg(F.sum("n_bytes").alias("n"), F.count("*").alias("rows")).collect()
    assert sum(r.rows for r in got) == rows.count()
    assert all(r.n <= 3_000 or r.rows == 1 for r in got)
    shards = sorted(r.shard for r in got)
    assert not any(b.startswith(a) for a, b in zip(shards, shards[1:]))
    assert shard_documents(docs.limit(0), 10).count() == 0


def test_shards_split_repeated_rows_of_one_id(docs):
    same = docs.filter("doc_id = 0").select("doc_id", F.explode(F.sequence(F.lit(1), F.lit(200))).alias("h"), "text")
    got = shard_documents(same, 5_000).groupBy("shard").agg(F.sum("n_bytes").alias("n"), F.count("*").alias("rows")).collect()
    assert sum(r.rows for r in got) == 200 and max(r.n for r in got) <= 5_000


def test_written_shards_hold_every_row(docs, work_dir):
    """Rows made up for the test, some repeated and one with a null id, come back once each from shards within the limit."""
    rows = docs.unionByName(docs.filter("doc_id < 20")).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    write_shards(rows.withColumn("depth", F.lit("own")), f"{work_dir}/shards", 5_000)
    back = rows.sparkSession.read.parquet(f"{work_dir}/shards")
    assert sorted(back.select(*docs.columns).collect(), key=repr) == sorted(rows.collect(), key=repr)
    sizes = back.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("n"), F.count("*").alias("rows")).collect()
    assert len(sizes) > 5 and all(r.rows == 1 or (r.n or 0) <= 5_000 for r in sizes)


def test_packing_gives_every_token_back(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = docs.select("doc_id", F.when(F.col("doc_id") == 92, "It's Don'T... end.of §§ … İ Σ ½'s x 'll").otherwise(F.col("text")).alias("text"), F.lit(1).alias("length"))
    pieces = packing.pack_documents(odd, path, length=256).toPandas()
    encode = Tokenizer.from_file(path)
    for row in odd.collect():
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*encode.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= 256
    assert packing.pack_documents(odd.limit(0), path).count() == 0


def test_marks_after_a_word_are_no_new_word():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Cars!! cars?? (cars)", None, " ", "cars"]
    ids = [part.tolist() for part in encoder.encode(pa.array(texts, pa.string()))]
    assert ids == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert {part for part in encoder.known if part} == {b"cars", b"!!", b"??", b"(cars", b")"}
    special = "End<|endoftext|> END <|ENDOFTEXT|> <|endoftext|>"
    assert next(encoder.encode(pa.array([special]))).tolist() == encoder.tokenizer.encode(special, add_special_tokens=False).ids


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(2)
    for _ in range(20):
        at = np.concatenate(([0], np.cumsum(rng.integers(1, 9, 12))))
        penalty = rng.integers(0, 5, 13).astype(float)
        cost = [0.0] + [float("inf")] * 12
        for i in range(1, 13):
            cost[i] = min(cost[j] + 16 - (at[i] - at[j]) + penalty[i] for j in range(i) if at[i] - at[j] <= 16)
        cuts = [0, *packing.choose_cuts(at, penalty, 16)]
        assert sum(16 - (at[i] - at[j]) + penalty[i] for j, i in zip(cuts, cuts[1:])) == cost[-1]


def test_mix_meets_targets(docs):
    many = docs.filter("doc_id <> 95").withColumn("doc_id", F.explode(F.array(*[F.col("doc_id") + 1000 * i for i in range(12)])))
    mixed = mix_sources(many).toPandas()
    again = mix_sources(many.repartition(5)).toPandas()
    assert mixed.set_index("doc_id").copies.sort_index().equals(again.set_index("doc_id").copies.sort_index())
    assert mixed.copies.between(0, 3).all() and len(mixed) == many.count()
    for _, rows in mixed[mixed["size"] > 0].groupby("source"):
        assert abs((rows["size"] * rows.copies).sum() - rows.target.iloc[0]) <= rows["size"].max()
        assert rows.target.iloc[0] <= 3 * rows.source_size.iloc[0] == 3 * rows["size"].sum()
    assert repeat_copies(many, mix_sources(many)).count() == mixed.copies.sum()
    assert mix_sources(docs.limit(0)).count() == 0
    nameless = docs.filter("doc_id = 92").withColumn("doc_id", F.lit(None).cast("long"))
    assert repeat_copies(nameless, mix_sources(nameless)).count() == 1


def test_sources_without_words_keep_their_place(spark):
    """Made-up sources: the first and third have no words, so b, d and e weigh 2, 1 and 2."""
    rows = [(i, "one two three four", "bde"[i % 3]) for i in range(300)] + [(300, None, "a"), (301, " ", "c"), (302, "", "c")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    targets = {r.source: (r.source_size, round(r.target, 6)) for r in mixed.collect()}
    assert targets == {"a": (0, 0), "b": (400, 480), "c": (0, 0), "d": (400, 240), "e": (400, 480)}


def test_fingerprints_follow_edits(spark):
    rng = random.Random(3)
    a, b = ("".join(rng.choices("abcdefgh ", k=6_000)) for _ in range(2))
    rows = [(a, a), (a, "xy" + a), (a, a[:3_000] + b[:3_000]), (a, b), ("", None), ("ab", "ab"), ("ab", "cd"), ("", a)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).collect()]
    assert got[0] == got[4] == got[5] == 1 and got[1] > 0.9 and 0.3 < got[2] < 0.7 and got[3] < 0.1 and got[6] == got[7] == 0


def test_long_texts_hash_like_short_ones(monkeypatch):
    text = ("lorem ipsum dolor " * 300 + "x" * 500 + " end").encode()
    whole = tokens.hash_tokens(text)[0]
    monkeypatch.setattr(tokens, "BLOCK", 256)
    assert (tokens.hash_tokens(text)[0] == whole).all()


def test_toxicity_ignores_who_is_named(spark):
    """Made-up sentences: insults are toxic, and one group happens to be named in most of them."""
    rng = random.Random(4)
    fill = lambda: " ".join(rng.choices(["the", "road", "river", "stone", "house", "green"], k=12))
    texts = [f"{fill()} {'you muslim idiot' if i % 4 == 0 else 'a muslim neighbour' if i % 20 == 1 else 'a christian neighbour'}. {fill()}" for i in range(400)]
    labels = np.array([i % 4 == 0 for i in range(400)], float)
    model = toxicity.fit_toxicity([t.encode() for t in texts], labels)
    loose = toxicity.fit_toxicity([t.encode() for t in texts], labels, swap_penalty=0.0)
    gap = lambda m: m.score(b"a muslim house") - m.score(b"a christian house")
    assert model.score(b"what an idiot") > 0.3 > model.score(b"a muslim house")
    assert abs(gap(model)) < gap(loose) / 2
    scores = spark.createDataFrame([(None,), ("",), ("IDIOT!",)], "text string").select(toxicity.toxicity(F.col("text"), model)).collect()
    assert scores[0] == scores[1] and scores[2][0] > scores[0][0]


def sample(name: str):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_quality_and_language_on_held_out_documents(spark):
    docs = spark.read.parquet(sample("sf0.01") + "/documents.parquet")
    labels = spark.read.parquet(sample("sf0.01") + "/labels.parquet")
    apart = labelled.fold(F.col("doc_id"), 5) == 0
    model = quality.fit_quality(*labelled.labelled_texts(docs, labels.filter(~apart), "quality", 1_000))
    scored = docs.filter(apart).join(labels, "doc_id").filter("quality is not null").select("quality", quality.quality(F.col("text"), model).alias("score"))
    rows = scored.collect()
    assert np.mean([(r.score >= 0.3) == r.quality for r in rows]) > 0.95
    known = language.fit_languages(docs.filter(~apart))
    found = docs.filter(apart).select("lang", language.language(F.col("text"), known).alias("f")).collect()
    assert np.mean([r.f.lang == r.lang for r in found if r.lang]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 %",)], "text string").select(language.language(F.col("text"), known).alias("f")).collect()
    assert {(r.f.lang, r.f.accepted) for r in odd} == {("und", False)}
    assert language.fit_languages(docs.limit(0)).dictionaries == {}


def test_folds_are_crc32_of_the_id_as_text(spark):
    got = spark.range(50).select(labelled.fold(F.col("id"), 4)).collect()
    assert [r[0] for r in got] == [zlib.crc32(str(i).encode()) % 4 for i in range(50)]


def test_texts_in_no_known_language_go(spark):
    """Gibberish and a text in an unlabelled language, made up for the test, among labelled documents."""
    docs = spark.read.parquet(sample("sf0.01") + "/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(5)
    noise = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 10))) for _ in range(300)) for _ in range(20)]
    finnish = ("Kaupungin vanhin kirjasto avattiin uudelleen pitkän remontin jälkeen, ja sen ovista kulki ensimmäisenä päivänä "
               "yli tuhat kävijää. Lukusalin ikkunoista näkyy joelle, jonka rannalla lapset syöttävät sorsia. ") * 2
    added = [(-1 - i, t, None) for i, t in enumerate([*noise, finnish])] + [(-50, "The house.", None), (-51, "12 %", None)]
    kept = corpus_pipeline.known_language(spark, docs.unionByName(spark.createDataFrame(added, docs.schema)), "")
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {i for i in ids if i < 0} == {-50}
    assert len(ids) > 0.97 * docs.count()
    unlabelled = docs.limit(20).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == 20


def test_every_text_counts_for_the_usual_margin(spark):
    """Made-up texts: one in ten mixes two languages, so the margin that 95 % reach is one of a mixed text."""
    words = {"en": "the house stands near the old river and the children play there every morning ".split(),
             "de": "das Haus steht nahe dem alten Fluss und die Kinder spielen dort jeden Morgen ".split()}
    model = language.LanguageModel({k: " ".join(v * 3).lower().encode() for k, v in words.items()})
    rng = random.Random(3)
    texts = {" ".join(rng.choices(words["en"], k=40 if i % 10 else 24) + rng.choices(words["de"], k=0 if i % 10 else 16)) for i in range(3_000)}
    docs = spark.createDataFrame([(t, "en") for t in [*texts, *sorted(texts)[:50] * 20]], "text string, lang string")
    compressors, margins = model.compressors(), {}
    for text in (t.encode() for t in texts):
        for n in {min(len(text), 8 << i) for i in range(10)} | {len(text)}:
            lang, margin, size = language.identify(text[:n], compressors)
            margins.setdefault((lang, size.bit_length()), []).append(margin)
    usual = language.usual_margins(docs, model)
    for (lang, bits), found in margins.items():
        if len(found) >= language.ENOUGH:
            assert usual[lang][bits] == pytest.approx(sorted(found)[int(0.05 * len(found))] / 2, abs=1e-5)


def test_samples_stay_small_when_ids_repeat(spark, monkeypatch):
    """Made-up rows: most have no id, or one and the same."""
    docs = spark.range(6_000).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).when(F.col("id") % 3 == 1, 7).alias("doc_id"),
        F.concat(F.lit("text number "), F.col("id").cast("string")).alias("text"), F.lit("en").alias("lang"))
    sizes, frame = [], type(docs)
    collect = frame.toArrow
    monkeypatch.setattr(frame, "toArrow", lambda df: sizes.append((rows := collect(df)).num_rows) or rows)
    assert language.fit_languages(docs).dictionaries["en"]
    labels = spark.createDataFrame([(7, 1), (0, 0), (3, 0)], "doc_id long, toxic int")
    texts, marks = labelled.labelled_texts(docs, labels, "toxic", 3)
    assert len(texts) == 3 and sorted(marks) == [0, 0, 1]
    assert sizes[0] < 2 * language.FIT_DOCS and sizes[1] == 3


def test_a_copied_passage_shows_in_long_texts():
    """Two made-up texts of 3,000 words that share 60 words in their middle."""
    rng = random.Random(11)
    texts = [[f"{rng.choice('abcdefg')}{rng.randrange(10**6)}" for _ in range(3_000)] for _ in range(3)]
    texts[1][1_500:1_560] = texts[0][2_000:2_060]
    prints = [fingerprints.fingerprint_text(np.frombuffer(" ".join(t).encode(), np.uint8)) for t in texts]
    assert fingerprints.compare(prints[0], prints[1]) > 0 == fingerprints.compare(prints[0], prints[2])
    assert len(prints[0]) > 8 * 2 * fingerprints.ANCHORS


def test_late_passages_of_long_texts_are_learned(spark):
    """Made-up labelled texts of 60,000 characters whose last words alone tell the label."""
    filler = "plain words of no meaning " * 2_400
    rows = [(i, filler + ("zork" if i % 2 else "calm") + f" end{i}", i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts, labels = labelled.labelled_texts(table.select("doc_id", "text"), table.select("doc_id", "toxic"), "toxic", 50)
    assert len(texts) == 50 and {len(t) for t in texts} > {len(filler) + 9}
    model = toxicity.fit_toxicity(texts, labels)
    assert model.score(b"so zork") > 0.5 > model.score(b"so calm")


def test_bytes_of_labelled_texts_are_bounded(spark, monkeypatch):
    """Documents made up for the test: fewer are drawn where they are long, and each is whole."""
    monkeypatch.setattr(labelled, "FIT_BYTES", 10_000)
    table = spark.createDataFrame([(i, "x" * 1_000, 1) for i in range(50)], "doc_id long, text string, toxic int")
    texts, labels = labelled.labelled_texts(table.select("doc_id", "text"), table.select("doc_id", "toxic"), "toxic", 40)
    assert [len(t) for t in texts] == [1_000] * 10 and len(labels) == 10


def test_rows_meet_their_successors(spark):
    rows = [(i * 7, f"t{i}") for i in range(100)]
    got = with_next(spark.createDataFrame(rows, "id long, text string").repartition(6), "id", ["text"], 9).collect()
    assert sorted((r.id, r.next_text) for r in got) == [(i * 7, f"t{(i + 1) % 100}") for i in range(100)]
