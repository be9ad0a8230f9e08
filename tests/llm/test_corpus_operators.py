"""The corpus operators against plain restatements, on small invented rows."""

from __future__ import annotations

import os
import re
import time

import numpy as np
import pandas as pd
import pytest

from skiff.llm import archives, common, credentials, decontamination, embeddings, language, packing, pages, quality, simhash, tokens

WORDS = "river stone cloud amber field quiet north lantern copper meadow".split()
PROSE = " ".join(WORDS * 3)
# Clashing column names, nulls, repeated rows and ids, odd and long texts; all made up.
ROWS = [(1, PROSE, "x"), (2, PROSE, "x"), (3, PROSE + " end", "y"), (4, None, None), (5, "", "z"), (5, "", "z"), (6, "a", None),
        (7, "  two   spaces\n \nand breaks ", "q"), (8, "é 日本語 <|endoftext|> it's 1,5", "q"), (9, "long " * 9000, "q")]
COLUMNS = "doc_id long, text string, component_id string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def test_simhash_groups(spark, docs, none):
    found = simhash.near_duplicates(docs).toPandas()
    prints = dict(zip(found["doc_id"], found["fingerprint"]))
    close = lambda a, b: bin((prints[a] ^ prints[b]) & (2 ** 64 - 1)).count("1") <= 2
    for doc_id, component in zip(found["doc_id"], found["component_id"]):
        reached = {doc_id}
        while more := {b for a in reached for b in prints if close(a, b)} - reached:
            reached |= more
        assert component == min(reached)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found["component_id"]))
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_are_those_of_the_library(name):
    counter, encoder, words = (kind(tokenizer(name)) for kind in (tokens.TokenCounter, tokens.TokenEncoder, tokens.WordEncoder))
    odd = ["   a", "a   b", "a\n b", "a \nb", "x\n \ny ", "don't. 'S", "tab\tx  ", "a\x1c b", "İ ǅ Σας", "a\n <|endoftext|> b", "end. 'end' end!? x'end"]
    for text in [t for _, t, _ in ROWS if t] + odd:
        want = counter.tokenizer.library.encode(text, add_special_tokens=False).ids
        assert counter.count(text) == len(want), text
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == np.frombuffer(words.encode(text), "<u4").tolist() == want, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_piece_is_looked_up_once_for_many_texts(name):
    words, asked = tokens.WordEncoder(tokenizer(name)), []
    odd = [None, " ", "a ", " a", "a\nb", "\n", "a  b", "été, Σας amber.", "\U0001f600 x\n <|endoftext|> b"]
    texts = [t for _, t, _ in ROWS] + odd + [PROSE] * 5

    class Lookup(dict):
        def __missing__(self, piece):
            asked.append(piece)
            return known[piece]

    known, words.ids = words.ids, Lookup()
    want = [words.tokenizer.library.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode_all(texts)] == want
    assert len(asked) == len(set(asked)) and set(WORDS) <= set(asked)
    assert words.encode_all([None, "", "one"])[:2] == [b"", b""] and words.encode_all([]) == []


def test_token_counts_keep_every_row(docs):
    found = sorted(map(tuple, tokens.count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect()))
    assert len(found) == len(ROWS) and found[3] == (4, 0, 0)


def test_packing_fills_sequences(docs, none):
    found = packing.pack(packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), capacity=50), capacity=50).toPandas()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 50
    assert found["sequence_id"].nunique() == -(-found["length"].sum() // 50)
    assert packing.pack(packing.token_pieces(none, tokenizer("word_bpe_49k.json"))).count() == 0


def test_filling_search_beats_best_fit():
    plan = packing.plan_sequences({6: 1, 5: 2, 4: 1}, capacity=10)
    assert plan["sequence"].max() == 1  # 6 + 4 and 5 + 5


def test_many_short_pieces_share_a_sequence():
    assert packing.plan_sequences({1: 2048})["sequence"].max() == 0
    assert packing.plan_sequences({2047: 1, 1: 2049})["sequence"].max() == 1


def test_fillings_leave_least_waste():
    random = np.random.default_rng(5)
    for _ in range(200):
        counts, room = np.r_[0, random.integers(0, 3, 12) * (random.random(12) < 0.4)], int(random.integers(0, 40))
        sums = {0}
        for length in np.repeat(np.arange(13), counts):
            sums |= {n + int(length) for n in sums}
        filling = packing.best_filling(counts, room)
        assert all(0 < n <= counts[length] for length, n in filling.items())
        assert sum(length * n for length, n in filling.items()) == max(n for n in sums if n <= room)


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([(10, " ".join(WORDS[2:] + WORDS[:2])), (11, "long"), (12, None), (None, "")], "item_id long, text string")
    found = {r.doc_id: [tuple(p) for p in r.passages] for r in decontamination.find_passages(docs, items).collect()}
    assert found[1] == [(10, 2, 22)] and found[9] == [(11, 0, 9000)] and found[4] == []
    gap = spark.createDataFrame([(1, " ".join(WORDS[:5] + ["new"] + WORDS[5:]))], "doc_id long, text string")
    item = spark.createDataFrame([(1, " ".join(WORDS))], "item_id long, text string")
    assert decontamination.find_passages(gap, item).first().passages == []
    assert len(decontamination.find_passages(gap, item, slop=1).first().passages) == 1
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {4, 5, 6, 7, 8}


def test_credentials_and_their_parts(spark):
    # Invented credentials.
    secret, access = "Ab1/" * 10, "AKIA" + "Q7" * 8
    texts = [f"id {access} key {secret} at https://store.example/x", f"alone {secret}", 'Token = "0123456789abcdef0123" é', None, "token = short"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, (texts[r.doc_id] or "")[s.start:s.end]) for s in r.spans] for r in credentials.credential_spans(rows).collect()}
    assert found[0] == [("access", access), ("secret", secret), ("endpoint", "https://store.example/x")]
    assert found[1] == found[3] == found[4] == []
    assert found[2] == [("assign", 'Token = "0123456789abcdef0123'), ("hex", "0123456789abcdef0123")]
    masked = {r.doc_id: r.text for r in credentials.redact(rows).collect()}
    assert masked == {0: "id [secret] key [secret] at [secret]", 1: texts[1], 2: '[secret]" é', 3: None, 4: texts[4]}


def test_archive_round_trip(spark, scratch_dir):
    rows = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", "x" * 5000), (4, "u", "x" * 5000), (-5, "v", "one")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives.write_archive(table, f"{scratch_dir}/a", file_bytes=400, shard_bytes=1000)
    archives.write_archive(table.repartition(5), f"{scratch_dir}/b", file_bytes=400, shard_bytes=1000)
    names = [n for n in sorted(os.listdir(f"{scratch_dir}/a")) if n.endswith(".gz")]
    assert len(names) > 1
    for name in [*names, archives.MANIFEST]:
        with open(f"{scratch_dir}/a/{name}", "rb") as a, open(f"{scratch_dir}/b/{name}", "rb") as b:
            assert a.read() == b.read()
    found = sorted((r.page_id, r.record_type, r.refers_to, r.payload) for r in archives.read_archive(spark, f"{scratch_dir}/a").collect())
    assert found == [(-5, "response", None, "one"), (1, "revisit", 2, None), (2, "response", None, "<p>é</p>"), (3, "response", None, ""),
                     (4, "response", None, "x" * 5000), (4, "revisit", 4, None)]


def test_main_text(spark):
    page = ("<title>T</title><nav><a href=/>Home</a></nav><div class='content'><h1>On &amp; on</h1><p>One\n  two<br>three"
            "<div class=comments><p>Nice!</p></div></div><footer>Legal</footer>")
    rows = spark.createDataFrame([(page,), (None,), ("",), ("<" * 50,)], "html string")
    assert [r[0] for r in rows.select(pages.main_text()).collect()][:3] == ["On & on\nOne two three", "", ""]


# Made-up pages without telling names.
@pytest.mark.parametrize("opening, closing", [("<div>", "</div>"), ("<section>", "</section>"), ('<div class="prose">', "</div>"), ("", ""),
                                              ("<table><tr><td>", "</td></tr></table>"), ("<div><div>", "</div></div>")])
def test_articles_without_a_name(opening, closing):
    page = f"<body><div><a href=/>Home</a> <a href=/n>News</a></div>{opening}<h1>T</h1><p>One two. Three four.</p><p>Five six.</p>{closing}<footer>Legal</footer>"
    assert pages.Extractor().extract([page]) == ["T\nOne two. Three four.\nFive six."]


def test_most_pages_keep_their_article_without_names(spark, sf001):
    whole = [r.html or "" for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()]
    bare = [re.sub(r"""\s(class|id|role)=("[^"]*"|'[^']*'|[^\s>]+)""", "", re.sub(r"<(/?)(article|main)\b", r"<\1div", page)) for page in whole]
    extractor = pages.Extractor()
    kept = [sum(map(len, set(a.split("\n")) & set(b.split("\n")))) > 0.5 * sum(map(len, set(a.split("\n")))) or not a
            for a, b in zip(extractor.extract(whole), extractor.extract(bare))]
    assert sum(kept) > 0.95 * len(kept)


# Made-up markup with stray quotes, and with elements that lack an end tag.
@pytest.mark.parametrize("markup, text", [
    ('<a href="x"">o</a>ne', "one"), ("<b title=don't>one</b>", "one"), ('<b class="x" ">one</b>', "one"),
    ('<b title="a > b" class = \'"\'>one</b>', "one"), ("<svg/>one", "one"), ('<svg class="i" />one', "one"),
    ("<svg><svg/><text>no</text></svg>one", "one"), ("<div><button>Go</div>one", "Go\none"), ("<object data=x>one", "one"),
    ("<button>Go<p>one</p><button>no</button>", "Go\none"), ("<button><b>no</b></button>one", "one"),
    ("<object><object>no</object>no</object>one", "one"), ("<button-row>one</button-row>", "one")])
def test_broken_markup_hides_no_text(markup, text):
    page = f"<article><h1>Title</h1><div>{markup}</div><p>It's two.</p><p>\"Three\", she said.</p></article><div class='footer'>Legal</div>"
    assert pages.Extractor().extract([page]) == [f'Title\n{text}\nIt\'s two.\n"Three", she said.']


def test_messages_on_a_tree_equal_enumeration():
    model = pages.ContentModel()
    model.pair = np.array([[0.3, -1.0], [0.2, 0.9]])
    unary, parents = np.array([[0, 0.5], [0, -1.0], [0, 2.0], [0, 0.1]]), np.array([-1, 0, 0, 2])
    weight = np.zeros((4, 2))
    for bits in range(16):
        y = [(bits >> i) & 1 for i in range(4)]
        p = np.exp(sum(unary[i, y[i]] for i in range(4)) + sum(model.pair[y[parents[i]], y[i]] for i in range(1, 4)))
        weight[np.arange(4), y] += p
    single, _ = model.beliefs(unary, parents, np.array([0, 1, 1, 2]))
    assert np.allclose(np.exp(single), weight / weight.sum(axis=1, keepdims=True))


def test_embedding_links_equal_brute_force(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(30, 16))
    vectors = [(c + random.normal(size=16) * 0.12).tolist() for c in centres for _ in range(20)]
    vectors += [vectors[0], None, [0.0] * 16, [float("nan")] * 16, [1.0, None], []]
    found = embeddings.near_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).toPandas().sort_values("vec_id")
    unit = np.array(vectors[:601])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert found["n_links"][:601].sum() >= 0.98 * links.sum() and (found["n_links"][:601].to_numpy() <= links).all()
    assert (found["n_links"][601:] == 0).all() and (found["vec_id"] == found["component_id"])[601:].all()


def test_languages_and_grades_on_held_out_texts(spark, sf001):
    table = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    held = "crc32(cast(doc_id as string)) % 3 = 1"
    network = language.train(table("documents").where(f"not {held}"))
    found = table("documents").where(held).select("lang", language.predicted(network).alias("p")).toPandas()
    assert (found["lang"] == found["p"].map(lambda p: p["lang"])).mean() > 0.95
    assert network.predict(pd.Series([None, "123 !"]))["lang"].tolist() == ["und", "und"]
    labelled = table("documents").join(table("labels"), "doc_id").selectExpr("doc_id", "text", "toxic", "case when toxic = 1 then 0 else 1 + quality end grade")
    model = quality.train(labelled.where(f"not {held}"))
    graded = labelled.where(held).select("toxic", quality.graded(model, 1).alias("g")).toPandas()
    assert ((graded["g"].map(lambda g: g["tail"]) < 0.5) == (graded["toxic"] == 1)).mean() > 0.93
    assert re.fullmatch("und", language.train(labelled.where("false").selectExpr("text", "'x' lang")).predict(pd.Series(["a"]))["lang"][0])


def test_vectors_of_two_lengths(spark):
    random = np.random.default_rng(2)
    base = {n: random.normal(size=n) for n in (5, 9, 16)}
    vectors = [(base[n] + random.normal(size=n) * 0.01).tolist() for n in (5, 9, 16) for _ in range(30)]
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component_id int")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, 29, i - i % 30) for i in range(90)}


def test_copies_of_one_text_do_not_fill_the_sample(spark):
    rng = np.random.default_rng(4)
    kinds = {"aa": "river stone cloud field quiet north meadow".split(), "bb": "zjebra kvarok pilzny drzewo mlaka szyna brzeg".split()}
    texts = [(" ".join(rng.choice(words, 12)), lang) for lang, words in kinds.items() for _ in range(400)]
    hash_of = spark.createDataFrame(texts, "text string, lang string").selectExpr("text", "lang", "pmod(xxhash64(text), 1000003) h").orderBy("h").where("lang = 'aa'")
    copied = [(hash_of.first().text, "aa")] * 20_000
    network = language.train(spark.createDataFrame(texts + copied, "text string, lang string"), max_rows=600)
    assert network.predict(pd.Series([" ".join(words) for words in kinds.values()]))["lang"].tolist() == ["aa", "bb"]


def least_sequences(lengths, capacity):
    """The fewest sequences for a few pieces, by trying all ways."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            at = rooms.index(room)
            place(i + 1, rooms[:at] + [room - lengths[i]] + rooms[at + 1:])
        place(i + 1, rooms + [capacity - lengths[i]])

    place(0, [])
    return best


def test_packing_of_few_pieces_is_the_best():
    random = np.random.default_rng(6)
    cases = [[9, 9, 8, 8, 7, 7, 6, 4]] + [sorted(random.integers(2, 14, random.integers(1, 11)).tolist(), reverse=True) for _ in range(150)]
    for lengths in cases:
        counts = {n: lengths.count(n) for n in lengths}
        assert packing.sequences_in(packing.fewest_sequences(counts, 20)) == least_sequences(lengths, 20), lengths


def test_search_for_fewer_sequences_ends_soon():
    began = time.process_time()
    found = packing.fewest_sequences(dict.fromkeys(range(500, 720, 4), 1), 2048)
    assert packing.sequences_in(found) <= 19 and time.process_time() - began < 20


def test_few_links_stay_in_few_partitions(spark, monkeypatch):
    kept, stored = [], common.stored
    monkeypatch.setattr(common, "stored", lambda df: kept.append(stored(df)) or kept[-1])
    links = spark.createDataFrame([(n, n + 1) for n in range(300) if n % 100] + [(7, None)], "a long, b long")
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = dict(map(tuple, common.connected_components(links).collect()))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == {n: max(1, (n - 1) // 100 * 100 + 1) for n in range(1, 301)}
    assert len(kept) > 2 and max(df.rdd.getNumPartitions() for df in kept[1:]) <= 12


def test_packing_never_needs_more_than_best_fit():
    random = np.random.default_rng(8)
    for size in (50, 500, 5000, 100_000):
        lengths = np.minimum(random.lognormal(6.5, 0.8, size).astype(int) + 1, 2048)
        counts = dict(zip(*(a.tolist() for a in np.unique(lengths, return_counts=True))))
        found = packing.fewest_sequences(counts, 2048)
        total = {}
        for filling, times in found:
            assert sum(n * copies for n, copies in filling.items()) <= 2048 and times > 0
            for n, copies in filling.items():
                total[n] = total.get(n, 0) + copies * times
        assert total == counts and packing.sequences_in(found) <= packing.sequences_in(packing.best_fit_decreasing(counts, 2048))
