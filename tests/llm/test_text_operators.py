"""Text operators on small made-up tables, against brute force and exact round trips."""

import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fraudscope.llm import class_model, contamination, credentials, elias_fano, languages, main_text, quality, token_files
from fraudscope.llm.similar_texts import candidate_groups, link_similar_texts
from fraudscope.llm.similar_vectors import Forest, link_similar_vectors
from fraudscope.llm.subwords import Subwords

ODD = [None, "", " \t\n", "a", "The the THE", "Ünïcode ΣΑΣ 你好 x\x1cy", "don't  stop\n \n now ", "a" * 3000, "<|endoftext|> tail"]


def frame(spark, texts):
    """Documents with an extra column whose name clashes with those the operators use inside."""
    rows = [(k, text, k % 2) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n bigint").repartition(3)


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_subwords_equal_the_library_and_decode(spark):
    codec, library = Subwords(spark), tokenizer("word_bpe_49k.json")
    docs = frame(spark, ODD).select("doc_id", codec.encode(F.col("text")).alias("ids"))
    for row in docs.select("doc_id", "ids", codec.decode(F.col("ids")).alias("decoded")).collect():
        ids = library.encode(ODD[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_token_files_hold_every_document(spark, tmp_path):
    library, folder = tokenizer("byte_bpe_50k.json"), str(tmp_path / "ids")
    manifest = token_files.write_token_files(frame(spark, ODD), folder, most=40)
    rows = token_files.read_token_files(manifest, folder).orderBy("doc_id").collect()
    start = 0
    for text, row in zip(ODD, rows, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    name = manifest.orderBy("part", "number").first()["name"]
    held = token_files.TokenFile((tmp_path / "ids" / name).read_bytes())
    assert held.tokens(0).tolist() == [2]


@pytest.mark.parametrize("values", [[], [5], [0, 0, 0], [-3, 7, 7, 10**12], list(range(0, 9000, 7))])
def test_elias_fano_reads_back(values):
    reader = elias_fano.Reader(elias_fano.write(np.array(values, np.int64)))
    assert reader.all().tolist() == values
    assert [reader.select(k) for k in range(len(values))] == values


def linked(texts, width, percent):
    """Components by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def test_similar_texts_equal_all_pairs(spark):
    draw = random.Random(5)
    base = [[f"w{draw.randrange(400)}" for _ in range(draw.choice((3, 12, 60, 200)))] for _ in range(12)]
    texts = [None, "", "one two", "ONE  two"]
    for words in base * 12:
        words = list(words)
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = f"x{draw.randrange(9)}"
        texts.append(" ".join(words))
    rows = link_similar_texts(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == linked(texts, 4, 85)
    assert link_similar_texts(frame(spark, texts).limit(0)).count() == 0


def test_similar_vectors_find_links_and_nothing_else(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((150, 16))
    vectors = np.repeat(centres, 4, axis=0) + draw.standard_normal((600, 16)) * 0.05
    vectors[1::40] = vectors[0::40]
    rows = [(k, v.tolist(), k % 8 // 4) for k, v in enumerate(vectors)]
    rows += [(600, None, 0), (601, [0.0] * 16, 0), (602, [float("nan")] * 16, 0), (603, vectors[0].tolist(), None), (604, [], 0)]
    out = link_similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).orderBy("vec_id").collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.arange(600) % 8 // 4
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    want = near.sum(axis=1) - 1
    got = np.array([r["n_links"] for r in out])
    assert (got[:600] <= want).all() and got.sum() >= 0.95 * want.sum() > 0
    assert all(r["n_links"] == 0 and r["component_id"] == r["vec_id"] and r["kept"] for r in out[600:])


def test_a_loose_group_of_most_vectors_keeps_its_links():
    draw = np.random.default_rng(1)
    centre = draw.standard_normal(64)
    group = centre / np.linalg.norm(centre) + draw.standard_normal((9000, 64)) * 0.14 / 8
    vectors = np.concatenate([group, draw.standard_normal((1000, 64))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, leaves = Forest(vectors.astype(np.float32), 7, near=0.2).leaves(vectors.astype(np.float32))
    held = [set() for _ in vectors]
    for row, leaf in zip(rows.tolist(), leaves.tolist()):
        held[row].add(leaf)
    a, b = draw.integers(0, 9000, (2, 5000))
    linked = (vectors[a] * vectors[b]).sum(axis=1) >= 0.98
    assert linked.sum() > 1000
    assert np.mean([bool(held[i] & held[j]) for i, j in zip(a[linked], b[linked])]) > 0.99


def test_benchmark_passages_are_marked_and_cut(spark):
    passage = "Zero one, two three four five six seven eight nine ten."
    texts = [None, "", f"Before it. {passage} After", "zero one two", "short ITEM here", passage[5:]]
    items = spark.createDataFrame([(7, passage), (12, passage), (3, "short item"), (4, None), (None, "")], "item_id bigint, text string")
    for block in (4_000_000, 60):  # one automaton, and several
        found = contamination.find_contamination(frame(spark, texts), items, block=block).orderBy("doc_id").collect()
        assert [r["items"] for r in found] == [[], [], ["12", "7"], [], ["3"], ["12", "7"]]
        assert [[tuple(s) for s in r["ranges"]] for r in found] == [[], [], [(2, 13)], [], [(0, 2)], [(0, 10)]]
    hits = contamination.find_contamination(frame(spark, texts), items).select("doc_id", "ranges")
    clean = frame(spark, texts).join(hits, "doc_id").where("doc_id = 2").select(contamination.without_words("text", "ranges")).first()[0]
    assert clean == "Before it. . After"


def test_short_benchmark_answers_alone_drop_no_document(spark, tmp_path):
    question, passage = "Which river runs through the old town of Bern?", "zero one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, question), (2, "the Aare"), (3, "yes"), (4, passage)], "item_id bigint, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = frame(spark, ["Yes, we swam in the Aare.", f"Quiz: {question} The Aare!", f"so {passage[5:]} it is", None])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3]


def test_secrets_are_found_and_redacted(spark):
    # all keys and passwords here are made up for the test
    key = "AKIA" + "ABCDEFGH2345"
    texts = [None, "", f'password = "abcd1234" and {key}', "token: short", "0123456789abcdef" * 2, "plain words only"] * 5
    docs = frame(spark, texts)
    spans = credentials.find_secrets(F.col("text"), credentials.fit_ratios(docs))
    rows = docs.select("doc_id", credentials.named(spans).alias("s"), credentials.redact(F.col("text"), spans).alias("t")).orderBy("doc_id").collect()
    assert [r["s"] for r in rows[:6]] == ["", "", "assign:0:20,access:26:42", "", "hex:0:32", ""]
    assert rows[2]["t"] == '[secret]" and [secret]'


def test_redaction_needs_one_python_process_a_task(spark, capsys):
    # the password is made up for the test, and one secret lies inside another
    texts = [None, "", f'password = "{"0123456789abcdef" * 2}" ends here', "plain words only"]
    docs = frame(spark, texts).withColumn("n_chars", F.length("text").cast("long"))
    clean = corpus_pipeline.redact_secrets(spark, docs, "")
    capsys.readouterr()
    clean.explain("simple")
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in clean.collect()}
    assert found == {0: (None, None), 1: ("", 0), 2: ('[secret]" ends here', 19), 3: ("plain words only", 16)}


def test_random_strings_differ_from_identifiers(spark):
    draw = random.Random(1)
    code = lambda n: "".join(draw.choices(credentials.ALPHABET[:62], k=n))  # made-up random strings
    texts = [f"secret={code(40)} the internationalisation configuration documentation" for _ in range(300)]
    ratios = credentials.fit_ratios(frame(spark, texts))
    assert ratios[credentials.pairs(code(40))].sum() > 14
    assert ratios[credentials.pairs("documentationconfiguration")].sum() < 0


def test_paths_and_long_names_are_no_secrets(spark):
    draw = random.Random(8)
    code = lambda n: "".join(draw.choices(credentials.ALPHABET, k=n))  # made-up random strings
    words = "usr local share applications default https example path some long page name documentation configuration".split()
    texts = [f"secret={code(40)} " + " ".join(draw.choices(words, k=30)) for _ in range(300)]
    ratios = credentials.fit_ratios(frame(spark, texts))
    tokens = ["/usr/local/share/applications/default", "https/example/path/some/long-page-name", "ApplicationDefaultPageName", code(18) + "/" + code(18)]
    spans = frame(spark, tokens).select("doc_id", credentials.named(credentials.find_secrets(F.col("text"), ratios)).alias("s")).orderBy("doc_id")
    assert [r["s"] for r in spans.collect()] == ["", "", "", "random:0:37"]


def test_languages_of_few_distinct_texts_are_learned(spark):
    letters = "abcdefghijkl"
    rows = [(f"{c}{c} {c}{c}{c} {c}", c) for c in letters for _ in range(400)]
    profiles = languages.fit_profiles(spark.createDataFrame(rows, "text string, lang string"), sample=50)
    assert profiles.languages == list(letters)
    assert [profiles.predict(f"{c}{c}{c}")[0] for c in letters] == list(letters)


def test_languages_of_held_out_texts(spark):
    words = {"aa": "bade kofu limo", "bb": "xyst qrwz vzzt"}
    draw = random.Random(2)
    text = lambda lang: " ".join("".join(draw.sample(w, 4)) for w in words[lang].split() * 8)
    docs = spark.createDataFrame([(text(lang), lang) for lang in words for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    profiles = languages.fit_profiles(docs)
    assert all(profiles.predict(text(lang))[0] == lang for lang in words for _ in range(10))
    odd = frame(spark, [None, "", "123 !?"]).select(languages.predict_language(F.col("text"), profiles).alias("p")).select("p.*").collect()
    assert {tuple(r) for r in odd} == {("und", 0.0)}
    assert languages.fit_profiles(docs.limit(0)).predict("text") == ("und", 0.0)


def test_class_model_counts_words_outside_the_vocabulary_too(spark):
    texts = ["a b a", "A c", None, "b b b d"]
    docs = frame(spark, texts)
    small, large = (
        {r["doc_id"]: r for r in class_model.score_texts(docs, docs.where("doc_id < 3"), vocabulary=v).collect()} for v in (2, 1000)
    )
    # training tokens: a a a b c and three ends; four distinct
    assert [large[k]["n_known"] for k in range(4)] == [4, 3, 1, 4]
    assert large[0]["train_tokens"] == 8
    assert abs(large[0]["base_score"] - np.log10(np.array([4, 2, 4, 4]) / 13).sum()) < 1e-9
    for k in range(4):
        assert abs(small[k]["base_score"] - large[k]["base_score"]) < 1e-9 and small[k]["n_known"] == large[k]["n_known"]


def test_class_model_learns_the_class_of_every_word(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CLUSTERED", 40)
    monkeypatch.setattr(class_model, "CLASSES", 4)
    draw = random.Random(6)
    # words of two kinds take turns; those of x and y are too rare for the exchange
    rare = [(f"x{k}", f"y{k}") for k in range(200)] * 3
    draw.shuffle(rare)
    often = lambda: f"a{draw.randrange(20)} b{draw.randrange(20)}"
    texts = [f"{often()} {x} {often().split()[1]} {often()} {often().split()[0]} {y} {often()}" for x, y in rare]
    turns = " ".join(f"x{k} y{k}" for k in range(20))
    blocks = " ".join([f"x{k}" for k in range(20)] + [f"y{k}" for k in range(20)])
    docs = frame(spark, [*texts, turns, blocks, "a1 x1 b1 never1 never2 a1"])
    for vocabulary in (41, 300):  # the second broadcasts some of the rare words, the first joins nearly all
        rows = {r["doc_id"]: r for r in class_model.score_texts(docs, docs.where("doc_id < 600"), vocabulary=vocabulary).collect()}
        assert abs(rows[600]["base_score"] - rows[601]["base_score"]) < 1e-9
        assert rows[600]["score"] > rows[601]["score"] + 10
        assert np.isfinite(rows[602]["score"]) and rows[602]["n_known"] == 5


def test_quality_tells_junk_from_prose(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghilmnoprstu", k=draw.randrange(2, 9)))
    prose = lambda: " ".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(6))
    junk = lambda: " ".join(word().upper() + "!!" if k % 2 else word() + "$$$" for k in range(50))
    docs = frame(spark, [prose() if k % 4 else junk() for k in range(400)] + [None, ""])
    scorer = quality.fit_scorer(docs)
    assert np.mean([scorer.score(prose()) >= quality.KEEP for _ in range(50)]) > 0.95
    assert np.mean([scorer.score(junk()) < quality.KEEP for _ in range(50)]) > 0.95
    assert scorer.score("") == 0.0


def test_main_text_leaves_out_menus_and_comments(spark):
    page = (
        "<head><title>T</title></head><nav><a href='/'>Home</a></nav><div class='content'><article><h1>A &amp; B</h1><p>First\n line.<br>More."
        "<p>Second one.<div class='ad'>Buy now</div></article></div><div id='comments'><p>Nice post.</div><form>Mail</form><footer>End</footer>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, "<script>x</script>")], "page_id bigint, html string")
    rows = pages.select(main_text.extract(F.col("html"), main_text.fit_weights(pages, "page_id")).alias("t")).collect()
    assert [r["t"] for r in rows] == ["A & B\nFirst line. More.\nSecond one.", "", ""]


@pytest.mark.parametrize(
    "start",
    [
        "<head><meta charset=utf-8><title>T</title><body>",
        "<head><title>T</title><style>p {}</style></head><svg class='icon'/>",
        "<svg><title>Icon</title><path d='M0'/></svg><iframe src='x'>",
        "<button>Press</button><select><option>One</select><button>",
    ],
)
def test_main_text_goes_on_after_elements_without_text(start):
    page = f"{start}<article><p>First line.<svg viewBox='0 0 1 1' /><p>Second one.</article><script>let end = 1"
    assert main_text.main_text(page, {}) == "First line.\nSecond one."


@pytest.mark.parametrize(
    ("more", "text"),
    [
        ("<p class='advert'>Buy now", ""),
        ("<p class='cookie-notice'>We use cookies.<p>Next.", "\nNext."),
        ("<ul><li>One<li class='ad'>Buy<ul><li>this</li></ul>now<li>Two</ul>", "\nOne\nTwo"),
        ("<table><tr><td class='ad'><div>Buy<td>Cell</table>", "\nCell"),
        ("<p>In <span class='sponsored'>our <span>ad</span></span> <b>the</b> text.", "\nIn the text."),
        ("<p>In <span class='sponsored'>an open<p>Next.", "\nIn\nNext."),
        ("<h2 class='page-header'>Part two</h2><hr class='ad'>More", "\nPart two\nMore"),
        ("<p>a > b <3 <a <a", "\na > b <3 <a <a"),
        ("<p>a > b <!-- and <b", "\na > b"),
    ],
)
def test_main_text_reads_names_on_every_element(more, text):
    assert main_text.main_text(f"<article><p>First line of a text.{more}", {}) == "First line of a text." + text


@pytest.mark.parametrize("piece", ["<a ", "<a '", "<div>", "<p class=ad>", "<li class=ad><div>", "<span class=ad>"])
def test_pages_of_unclosed_tags_take_linear_time(piece):
    start = time.process_time()
    main_text.main_text("<p>x</p>" + piece * 50_000, {})
    assert time.process_time() - start < 10


@pytest.mark.parametrize("wrapper", ["form", "html class='no-js nav-closed'", "div class='has-sidebar'", "div class='content-sidebar-wrap'"])
def test_main_text_stays_inside_page_wide_wrappers(wrapper):
    text = "<p>First line of a text.<p>Second one."
    rest = "<div class='sidebar'><article>Other news</article></div><div id='comments'><p>Nice post, and a comment longer than the text itself.</div>"
    page = f"<{wrapper}><nav>Home</nav>%s{rest}</{wrapper.split()[0]}><footer>End</footer>"
    weights = {"tag p": 3.0}
    assert main_text.main_text(page % f"<article>{text}</article>", weights) == "First line of a text.\nSecond one."
    assert main_text.main_text(page % f"<main>{text}{rest}</main>", weights) == "First line of a text.\nSecond one."
    plain = f"<{wrapper}><nav>Home</nav><div>{text}</div></{wrapper.split()[0]}><footer>End</footer>"
    assert main_text.main_text(plain, weights) == "First line of a text.\nSecond one."


def test_cheapest_labels_equal_all_labellings():
    draw = random.Random(9)
    for _ in range(60):
        n = draw.randrange(1, 9)
        scores = [draw.uniform(-2, 2) for _ in range(n)]
        edges = [[] for _ in range(n)]
        for a in range(n):
            for b in range(a):
                if draw.random() < 0.5:
                    cost = draw.uniform(0, 2)
                    edges[a].append((b, cost))
                    edges[b].append((a, cost))
        price = lambda keep: sum(abs(s) for s, k in zip(scores, keep) if (s > 0) != k) + sum(c for a in range(n) for b, c in edges[a] if b < a and keep[a] != keep[b])
        best = min(price([bool(m >> k & 1) for k in range(n)]) for m in range(1 << n))
        assert abs(price(main_text.cheapest_labels(scores, edges)) - best) < 1e-9


def test_one_shingle_shared_by_chance_opens_no_groups(spark):
    sizes = (980, 1010, 1040, 1090)
    one = [(i, n, [1, 3] if i == 0 else [1]) for i, n in enumerate(sizes)]
    other = [(10 + i, n, [2, 3] if i == 0 else [2]) for i, n in enumerate(sizes)]
    sets = spark.createDataFrame(one + other, "set long, n long, first array<long>")
    groups, pairs = candidate_groups(sets, 85)
    assert groups.count() == 8
    assert pairs.count() == 0
